-- Weak squares grouped by the smallest square that each can reach.
-- uses: grid_coverage
WITH RECURSIVE holes AS (FROM grid_coverage WHERE weak), touching AS (
    SELECT a.id AS a, b.id AS b
    FROM holes a JOIN holes b ON abs(a.xIndex - b.xIndex) <= 1 AND abs(a.yIndex - b.yIndex) <= 1
), reached(origin, id) AS (
    SELECT id, id FROM holes
    UNION SELECT origin, b FROM reached JOIN touching ON id = a AND b > origin
)
SELECT region_id, count(*) AS squares, sum(reports)::BIGINT AS reports,
       sum(weak_reports)::BIGINT AS weak_reports,
       min(xIndex) AS min_x, max(xIndex) AS max_x, min(yIndex) AS min_y, max(yIndex) AS max_y
FROM holes JOIN (SELECT id, min(origin) AS region_id FROM reached GROUP BY id) USING (id)
GROUP BY region_id
