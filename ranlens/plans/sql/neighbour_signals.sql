-- Neighbours per square, with their carrier and code also as integers.
-- uses: grid_assign
SELECT id, LteNcEarfcn, LteNcPci, count(*) AS reportNum,
       round(10 * sum(g.LteNcRSRP::DECIMAL(18, 8)) / count(*)) / 10 AS LteNcRSRP,
       round(10 * sum(g.LteNcRSRQ::DECIMAL(18, 8)) / count(*)) / 10 AS LteNcRSRQ,
       xIndex, yIndex,
       TRY_CAST(regexp_extract(LteNcEarfcn, '^[0-9]+$') AS INTEGER) AS earfcn,
       TRY_CAST(regexp_extract(LteNcPci, '^[0-9]+$') AS INTEGER) AS pci
FROM grid_assign g
GROUP BY ALL
