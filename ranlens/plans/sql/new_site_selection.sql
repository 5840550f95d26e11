-- Ten greedy picks, each carrying the list of squares covered so far.
-- uses: grid_coverage
WITH RECURSIVE covers AS (
    SELECT c.id, c.xIndex, c.yIndex, w.id AS square, w.weak_reports
    FROM grid_coverage c JOIN grid_coverage w
      ON w.weak AND (c.xIndex - w.xIndex) ** 2 + (c.yIndex - w.yIndex) ** 2 <= 9
), picks(pick, id, xIndex, yIndex, gain, squares, covered) AS (
    SELECT 0, 0::BIGINT, 0, 0, 0::BIGINT, 0::BIGINT, []::BIGINT[]
    UNION ALL (
        SELECT pick + 1, c.id, c.xIndex, c.yIndex, sum(weak_reports), count(*), covered || list(square)
        FROM picks, covers c
        WHERE pick < 10 AND NOT list_contains(covered, square)
        GROUP BY pick, covered, c.id, c.xIndex, c.yIndex
        ORDER BY sum(weak_reports) DESC, c.id
        LIMIT 1
    )
)
SELECT * EXCLUDE (covered) FROM picks WHERE pick > 0
