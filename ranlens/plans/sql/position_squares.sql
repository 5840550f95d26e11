-- The square of each position on a line, where it has one.
-- uses: measurement_fields, grid_axes
SELECT UELongitude, UELatitude,
       (SELECT count(*) FROM grid_axes WHERE axis = 'longitude') * y.idx + x.idx + 1 AS id,
       x.idx AS xIndex, y.idx AS yIndex
FROM (SELECT DISTINCT n[35] AS UELongitude, n[36] AS UELatitude FROM measurement_fields)
JOIN grid_axes x ON x.axis = 'longitude' AND UELongitude BETWEEN x.low AND x.high
JOIN grid_axes y ON y.axis = 'latitude' AND UELatitude BETWEEN y.low AND y.high
QUALIFY x.idx > 0 AND y.idx > 0 AND 1 = row_number() OVER (
    PARTITION BY UELongitude, UELatitude ORDER BY x.depth DESC, x.idx, y.depth DESC, y.idx
)
