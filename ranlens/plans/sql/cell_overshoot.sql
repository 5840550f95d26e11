-- The distances of each cell's reports from its site.
-- uses: measurement_reports, site_positions
SELECT ecgi, count(*) AS reports, count(*) FILTER (distance > 10) AS far_reports,
       list_sort(list(distance))[(9 * reports + 9) // 10] AS p90_distance,
       max(distance) AS max_distance, reports >= 20 AND far_reports > 0.05 * reports AS overshoots
FROM (
    SELECT ecgi, sqrt((r.xIndex - s.xIndex) ** 2 + (r.yIndex - s.yIndex) ** 2) AS distance
    FROM measurement_reports r JOIN site_positions s USING (ecgi)
    WHERE is_current
)
GROUP BY ecgi
