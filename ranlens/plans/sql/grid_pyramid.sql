-- Reports per tile at six zoom levels.
-- uses: measurement_reports
SELECT zoom, xIndex >> zoom AS tile_x, yIndex >> zoom AS tile_y, count(*) AS reports,
       count(*) FILTER (rsrp < -110) AS weak_reports, count(DISTINCT id) AS squares,
       count(DISTINCT ecgi) AS cells, avg(rsrp) AS mean_rsrp
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS zoom FROM measurement_reports)
GROUP BY ALL
