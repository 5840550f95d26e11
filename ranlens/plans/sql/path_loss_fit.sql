-- Least squares of strength over the logarithm of distance.
-- uses: grid_assign, site_positions
WITH points AS (
    SELECT ecgi, LteScRSRP AS y, log10(greatest(10, 2 * 6371000 * asin(sqrt(
        sin(radians(UELatitude - latitude) / 2) ** 2
        + cos(radians(UELatitude)) * cos(radians(latitude))
        * sin(radians(UELongitude - longitude) / 2) ** 2
    )))) AS x
    FROM (SELECT DISTINCT ecgi, reportid, UELongitude, UELatitude, LteScRSRP FROM grid_assign)
    JOIN site_positions USING (ecgi)
    WHERE is_current
), fits AS (
    SELECT ecgi, count(*) AS samples, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY ecgi
    HAVING count(*) >= 20 AND max(x) - min(x) >= 0.1
)
SELECT fits.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM fits JOIN points USING (ecgi)
GROUP BY ALL
