-- Squares grouped by the peak at which their way up ends.
-- uses: grid_coverage
WITH RECURSIVE pointers AS (
    SELECT a.id, a.reports, first(b.id ORDER BY b.reports DESC, b.id) AS up
    FROM grid_coverage a JOIN grid_coverage b
      ON b.xIndex BETWEEN a.xIndex - 1 AND a.xIndex + 1
     AND b.yIndex BETWEEN a.yIndex - 1 AND a.yIndex + 1
    GROUP BY ALL
), walks(id, carried, steps) AS (
    SELECT id, reports, 0 FROM pointers
    UNION ALL SELECT up, carried, steps + 1 FROM walks JOIN pointers USING (id) WHERE up != id
)
SELECT id AS peak_id, p.reports AS peak_reports, count(*) AS squares,
       sum(carried)::BIGINT AS reports, max(steps) AS max_steps
FROM walks JOIN pointers p USING (id)
WHERE up = id
GROUP BY ALL
