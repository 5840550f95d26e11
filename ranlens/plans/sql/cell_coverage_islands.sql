-- Each cell's squares grouped by the smallest square that each can reach.
-- uses: scell_report, grid_assign
WITH RECURSIVE served AS (
    FROM scell_report JOIN (SELECT DISTINCT id, xIndex, yIndex FROM grid_assign) USING (id)
    WHERE ecgi NOT IN ('', 'NIL')
), touching AS (
    SELECT ecgi, a.id, b.id AS other
    FROM served a JOIN served b USING (ecgi)
    WHERE abs(a.xIndex - b.xIndex) <= 1 AND abs(a.yIndex - b.yIndex) <= 1
), reached(ecgi, origin, id) AS (
    SELECT ecgi, id, id FROM touching GROUP BY ecgi, id HAVING min(other) = id
    UNION SELECT ecgi, origin, other FROM reached JOIN touching USING (ecgi, id)
)
SELECT ecgi, patch_id, count(*) AS squares, sum(reportNum)::BIGINT AS reports,
       row_number() OVER (PARTITION BY ecgi ORDER BY sum(reportNum) DESC, patch_id) = 1 AS is_main
FROM served
JOIN (SELECT ecgi, id, min(origin) AS patch_id FROM reached GROUP BY ALL) USING (ecgi, id)
GROUP BY ecgi, patch_id
