-- The distinct intervals in order, with the depth at which halving reaches each.
-- uses: grid_intervals
WITH RECURSIVE numbered AS (
    SELECT axis, (row_number() OVER (PARTITION BY axis ORDER BY low, high) - 1)::INTEGER AS idx,
           low, high
    FROM (SELECT DISTINCT axis, low, high FROM grid_intervals)
), halves(axis, a, b, depth) AS (
    SELECT axis, 0, max(idx), 0 FROM numbered GROUP BY axis
    UNION ALL
    SELECT axis, unnest([a, (a + b) // 2 + 1]), unnest([(a + b) // 2 - 1, b]), depth + 1
    FROM halves
    WHERE a < b
)
SELECT numbered.*, depth
FROM numbered JOIN halves ON numbered.axis = halves.axis AND idx = (a + b) // 2 AND a <= b
