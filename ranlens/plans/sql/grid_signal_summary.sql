-- Listed squares with their lines.
-- uses: grid_assign
SELECT g.id, latitude_min AS latitudeMin, latitude_max AS latitudeMax,
       longitude_min AS longitudeMin, longitude_max AS longitudeMax,
       avg(a.LteScRSRP) AS LteScRSRP, count(*) AS reportNum, count(DISTINCT ecgi) AS scellNum
FROM grid_assign a JOIN grid_info g ON g.id = a.id::VARCHAR
GROUP BY ALL
