-- Faulty rows of the grid definition and undefined squares.
-- uses: grid_intervals, grid_axes
WITH sizes AS (
    SELECT count(*) FILTER (axis = 'longitude') AS nx, count(*) FILTER (axis = 'latitude') AS ny
    FROM grid_axes
), expected AS (
    SELECT id, (1 + sum(idx * if(axis = 'latitude', (SELECT nx FROM sizes), 1)))::BIGINT AS expected_id
    FROM grid_intervals JOIN grid_axes USING (axis, low, high)
    GROUP BY id
    HAVING count(*) = 2
)
SELECT id, if(expected_id IS NULL, 'bad_bounds', 'wrong_id') AS problem, expected_id
FROM grid_info LEFT JOIN expected USING (id)
WHERE id IS DISTINCT FROM expected_id::VARCHAR
UNION ALL
SELECT id, 'undefined', NULL
FROM (SELECT unnest(range(1, nx * ny + 1))::VARCHAR AS id FROM sizes) ANTI JOIN grid_info USING (id)
