-- The circular mean of the bearings from each cell's site to its reports, beside the plan's.
-- uses: measurement_reports, site_positions
WITH bearings AS (
    SELECT ecgi, if(r.id = s.id, NULL, atan2(r.xIndex - s.xIndex, r.yIndex - s.yIndex)) AS bearing
    FROM measurement_reports r JOIN site_positions s USING (ecgi)
    WHERE is_current
), directions AS (
    SELECT ecgi, count(*) AS reports, count(bearing) AS bearings,
           avg(sin(bearing)) AS east, avg(cos(bearing)) AS north, sqrt(east ** 2 + north ** 2) AS focus
    FROM bearings GROUP BY ecgi
), planned AS (
    SELECT array_to_string(string_split(ecgi, '-')[-2:], '-') AS short_ecgi,
           (azimuth % 360 + 360) % 360 AS planned_azimuth
    FROM cell_antennas
    QUALIFY row_number() OVER (PARTITION BY short_ecgi ORDER BY antenna_id DESC) = 1
)
SELECT ecgi, reports,
       if(bearings >= 20 AND focus >= 0.1, round(degrees(atan2(east, north)) + 360, 1) % 360, NULL)
           AS azimuth,
       focus, planned_azimuth,
       round(180 - abs(abs(azimuth - planned_azimuth) - 180), 1) AS deviation,
       coalesce(deviation > 60, false) AS turned
FROM directions LEFT JOIN planned ON ecgi = short_ecgi
