-- The square of each inventory row that has one.
-- uses: site_coordinates, grid_axes
SELECT s.id AS site_id,
       (SELECT count(*) FROM grid_axes WHERE axis = 'longitude') * y.idx + x.idx + 1 AS id,
       x.idx AS xIndex, y.idx AS yIndex
FROM site_coordinates s
JOIN grid_axes x ON x.axis = 'longitude' AND degrees[1] BETWEEN x.low AND x.high
JOIN grid_axes y ON y.axis = 'latitude' AND degrees[2] BETWEEN y.low AND y.high
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY x.depth DESC, x.idx, y.depth DESC, y.idx) = 1
    AND x.idx > 0 AND y.idx > 0
