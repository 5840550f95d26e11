-- Listed squares with their reports and serving cells.
-- uses: scell_report
SELECT g.id, latitude_min AS latitudeMin, latitude_max AS latitudeMax,
       longitude_min AS longitudeMin, longitude_max AS longitudeMax,
       sum(s.reportNum)::BIGINT AS reportNum, count(DISTINCT ecgi) AS scellNum
FROM scell_report s JOIN grid_info g ON g.id = s.id::VARCHAR
GROUP BY ALL
