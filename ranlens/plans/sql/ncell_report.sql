-- Neighbours with the serving cells of the same square that match, or else the nearest site.
-- uses: neighbour_signals, scell_report, site_positions
WITH nearest AS (
    SELECT n.* EXCLUDE (xIndex, yIndex, earfcn, pci), s.ecgi
    FROM neighbour_signals n LEFT JOIN site_positions s USING (earfcn, pci)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY n.id, LteNcEarfcn, LteNcPci
        ORDER BY (n.xIndex - s.xIndex) ** 2 + (n.yIndex - s.yIndex) ** 2, s.ecgi NULLS LAST
    )
)
SELECT n.* REPLACE (coalesce(c.ecgi, n.ecgi) AS ecgi),
       if(c.ecgi IS NULL, '最近小区匹配', 'Scell匹配') AS matchType
FROM nearest n
LEFT JOIN scell_report c ON c.id = n.id AND LteScEarfcn = LteNcEarfcn AND LteScPci = LteNcPci
