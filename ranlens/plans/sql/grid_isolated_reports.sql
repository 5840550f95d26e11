-- Reports without a neighbour, per square.
-- uses: measurement_fields, position_squares, measurement_reports
WITH isolated AS (
    SELECT id, f[6], f[7], max(n[9]) AS strength
    FROM measurement_fields JOIN position_squares ON UELongitude = n[35] AND UELatitude = n[36]
    WHERE f[10] = 'NIL' AND f[19] = 'NIL' AND f[20] = 'NIL' AND n[9] IS NOT NULL
    GROUP BY ALL
)
SELECT id, count(*) AS isolated_reports, avg(strength) AS mean_rsrp,
       (SELECT count(*) FROM measurement_reports r WHERE r.id = i.id) AS kept_reports
FROM isolated i
GROUP BY id
