-- Each square's longitude and latitude interval, where it has a sound one.
SELECT id, axis, bounds[1] + 0 AS low, bounds[2] + 0 AS high
FROM (
    SELECT id, axis, list_transform(texts, lambda text: TRY_CAST(regexp_extract(
        text, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1
    ) AS DOUBLE)) AS bounds
    FROM (
        SELECT id, 'longitude' AS axis, [longitude_min, longitude_max] AS texts FROM grid_info
        UNION ALL SELECT id, 'latitude', [latitude_min, latitude_max] FROM grid_info
    )
)
WHERE isfinite(low) AND isfinite(high) AND low < high
