-- The three nearest squares with a site.
-- uses: grid_coverage, site_positions, measurement_reports
WITH locations AS (
    SELECT id, xIndex, yIndex, list(ecgi) AS names FROM site_positions WHERE is_current GROUP BY ALL
), nearest AS (
    SELECT c.id, l.id AS site_square, names,
           ((c.xIndex - l.xIndex) ** 2 + (c.yIndex - l.yIndex) ** 2)::BIGINT AS distance2,
           row_number() OVER (PARTITION BY c.id ORDER BY distance2, l.id)::INTEGER AS place
    FROM grid_coverage c, locations l
    QUALIFY place <= 3
)
SELECT id, place, site_square, distance2, len(names) AS cells,
       count(*) FILTER (list_contains(names, ecgi)) AS served_reports
FROM nearest JOIN measurement_reports USING (id)
GROUP BY ALL
