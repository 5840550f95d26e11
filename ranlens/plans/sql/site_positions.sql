-- The inventory rows with a carrier, a code and a square.
-- uses: site_coordinates, site_squares
WITH placed AS (
    SELECT site_id, regexp_extract(s.ecgi, '([^-]*-)?[^-]*$') AS ecgi, pci, earfcn, tac,
           degrees[1] AS longitude, degrees[2] AS latitude, q.id, xIndex, yIndex
    FROM site_coordinates s JOIN site_squares q ON s.id = site_id
    WHERE pci IS NOT NULL AND earfcn IS NOT NULL
)
SELECT *, ecgi IS NOT NULL AND site_id = max(site_id) OVER (PARTITION BY ecgi) AS is_current
FROM placed
