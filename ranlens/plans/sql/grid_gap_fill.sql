-- Unmeasured squares with the weighted mean of the measured ones within two squares.
-- uses: grid_axes, grid_coverage
WITH squares AS (
    SELECT (SELECT count(*) FROM grid_axes WHERE axis = 'longitude') * y.idx + x.idx + 1 AS id,
           x.idx AS xIndex, y.idx AS yIndex
    FROM grid_axes x, grid_axes y
    WHERE x.axis = 'longitude' AND y.axis = 'latitude' AND x.idx > 0 AND y.idx > 0
)
SELECT h.*, count(d.id)::INTEGER AS donors,
       weighted_avg(mean_rsrp, 1 / ((d.xIndex - h.xIndex) ** 2 + (d.yIndex - h.yIndex) ** 2))
           AS filled_rsrp
FROM (FROM squares ANTI JOIN grid_coverage USING (id)) h
LEFT JOIN grid_coverage d
  ON d.xIndex BETWEEN h.xIndex - 2 AND h.xIndex + 2 AND d.yIndex BETWEEN h.yIndex - 2 AND h.yIndex + 2
GROUP BY ALL
