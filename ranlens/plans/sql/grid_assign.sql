-- The usable lines with their square.
-- uses: measurement_parse, position_squares
FROM measurement_parse JOIN position_squares USING (UELongitude, UELatitude)
