-- The inventory with its coordinates as numbers.
SELECT *, list_transform([longitude, latitude], lambda text: TRY_CAST(regexp_extract(
    text, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1
) AS DOUBLE)) AS degrees
FROM site_lte
