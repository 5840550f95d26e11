-- The nearest other cell with the same carrier and code.
-- uses: site_positions
SELECT ecgi, earfcn, pci, count(other) AS reusers,
       first(other ORDER BY apart, other) AS nearest_ecgi, min(apart) AS distance2
FROM (
    SELECT a.ecgi, a.earfcn, a.pci, b.ecgi AS other,
           ((a.xIndex - b.xIndex) ** 2 + (a.yIndex - b.yIndex) ** 2)::BIGINT AS apart
    FROM site_positions a LEFT JOIN site_positions b
      ON b.is_current AND a.earfcn = b.earfcn AND a.pci = b.pci AND a.ecgi != b.ecgi
    WHERE a.is_current
)
GROUP BY ALL
