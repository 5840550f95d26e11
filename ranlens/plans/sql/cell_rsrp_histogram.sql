-- Each cell's reports in twenty bands.
-- uses: measurement_reports
SELECT ecgi, band_low, count(*) FILTER (band = band_low) AS reports,
       count(*) FILTER (band <= band_low) / count(*) AS cumulative_share
FROM (
    SELECT ecgi, least(greatest(floor(rsrp / 5) * 5, -140), -45) AS band,
           unnest(range(-140, -40, 5))::INTEGER AS band_low
    FROM measurement_reports
    WHERE ecgi NOT IN ('', 'NIL')
)
GROUP BY ALL
