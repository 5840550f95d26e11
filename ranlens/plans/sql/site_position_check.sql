-- Each site against the median position of its cell.
-- uses: grid_assign, site_positions
WITH middles AS (
    SELECT ecgi, count(*) AS positions,
           list_sort(list(UELongitude))[(positions + 1) // 2] AS mid_longitude,
           list_sort(list(UELatitude))[(positions + 1) // 2] AS mid_latitude
    FROM (SELECT DISTINCT ecgi, UELongitude, UELatitude FROM grid_assign)
    GROUP BY ecgi
)
SELECT ecgi, site_id, positions, mid_longitude, mid_latitude,
       2 * 6371000 * asin(sqrt(
           sin(radians(mid_latitude - latitude) / 2) ** 2
           + cos(radians(mid_latitude)) * cos(radians(latitude))
           * sin(radians(mid_longitude - longitude) / 2) ** 2
       )) AS offset_m,
       positions >= 10 AND offset_m > 1000 AS suspect
FROM middles JOIN site_positions USING (ecgi)
WHERE is_current
