-- Each neighbour of each report with its greatest strength.
-- uses: grid_assign
SELECT id, ecgi, reportid, LteNcEarfcn, LteNcPci, max(LteNcRSRP) AS heard
FROM grid_assign
GROUP BY ALL
