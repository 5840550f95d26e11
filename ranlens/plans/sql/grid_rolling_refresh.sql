-- The serving-cell table of three overlapping three-day windows.
-- uses: grid_assign
SELECT end_day, id, ecgi,
       min([g.LteScEarfcn, g.LteScPci])[1] AS LteScEarfcn,
       min([g.LteScEarfcn, g.LteScPci])[2] AS LteScPci,
       count(DISTINCT reportid) AS reportNum,
       round(10 * sum(g.LteScRSRP::DECIMAL(18, 8)) / count(*)) / 10 AS LteScRSRP,
       round(10 * sum(g.LteScRSRQ::DECIMAL(18, 8)) / count(*)) / 10 AS LteScRSRQ
FROM grid_assign g
JOIN (
    SELECT day::VARCHAR AS end_day, (day - unnest([0, 1, 2]))::VARCHAR AS folder_day
    FROM range(20181104, 20181107) AS days(day)
) ON left(folder, 8) = folder_day
GROUP BY end_day, id, ecgi
