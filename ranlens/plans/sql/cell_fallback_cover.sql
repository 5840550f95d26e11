-- The cell on which each cell's reports would fall back.
-- uses: measurement_reports, report_entries, ncell_report
WITH fallbacks AS (
    SELECT id, e.ecgi, reportid, first(n.ecgi ORDER BY heard DESC, n.ecgi) AS fallback
    FROM report_entries e JOIN ncell_report n USING (id, LteNcEarfcn, LteNcPci)
    WHERE heard >= -110 AND n.ecgi NOT IN ('', 'NIL', e.ecgi)
    GROUP BY ALL
), counted AS (
    SELECT ecgi, fallback, count(*) AS n, count(fallback) AS taken
    FROM measurement_reports LEFT JOIN fallbacks USING (id, ecgi, reportid)
    WHERE ecgi NOT IN ('', 'NIL')
    GROUP BY ALL
)
SELECT ecgi, sum(n)::BIGINT AS reports, sum(n - taken)::BIGINT AS stranded,
       first(fallback ORDER BY taken DESC, fallback) AS main_fallback, max(taken) AS main_reports
FROM counted
GROUP BY ecgi
