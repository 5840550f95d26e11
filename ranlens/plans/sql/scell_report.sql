-- Serving cells per square.
-- uses: grid_assign
SELECT id, ecgi,
       min([g.LteScEarfcn, g.LteScPci])[1] AS LteScEarfcn,
       min([g.LteScEarfcn, g.LteScPci])[2] AS LteScPci,
       count(DISTINCT reportid) AS reportNum,
       round(10 * sum(g.LteScRSRP::DECIMAL(18, 8)) / count(*)) / 10 AS LteScRSRP,
       round(10 * sum(g.LteScRSRQ::DECIMAL(18, 8)) / count(*)) / 10 AS LteScRSRQ
FROM grid_assign g
GROUP BY id, ecgi
