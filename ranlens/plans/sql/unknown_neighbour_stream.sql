-- Neighbours without a matching site within twenty squares.
-- uses: grid_assign, site_positions
SELECT ecgi, earfcn, pci, count(*) AS line_count, max(LteNcRSRP) AS max_rsrp,
       min(folder) AS first_folder, max(folder) AS last_folder
FROM (
    SELECT *, TRY_CAST(regexp_extract(LteNcEarfcn, '^[0-9]{1,9}$') AS INTEGER) AS earfcn,
              TRY_CAST(regexp_extract(LteNcPci, '^[0-9]{1,9}$') AS INTEGER) AS pci
    FROM grid_assign
) l
WHERE earfcn IS NOT NULL AND pci IS NOT NULL AND NOT EXISTS (
    FROM site_positions s
    WHERE s.earfcn = l.earfcn AND s.pci = l.pci
      AND abs(s.xIndex - l.xIndex) <= 20 AND abs(s.yIndex - l.yIndex) <= 20
)
GROUP BY ALL
