-- The rows of the neighbour table per carrier, each beside its nearest matching site.
-- uses: ncell_report, neighbour_signals, site_positions
WITH closest AS (
    SELECT n.id, LteNcEarfcn, LteNcPci, s.ecgi AS site,
           (n.xIndex - s.xIndex) ** 2 + (n.yIndex - s.yIndex) ** 2 AS distance2
    FROM neighbour_signals n LEFT JOIN site_positions s USING (earfcn, pci)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY n.id, LteNcEarfcn, LteNcPci ORDER BY distance2, s.ecgi NULLS LAST
    )
)
SELECT LteNcEarfcn AS earfcn,
       count(*) FILTER (served) AS same_square,
       count(distance2) FILTER (NOT served) AS nearest_site,
       count(*) FILTER (NOT served AND distance2 > 400) AS far_site,
       count(*) FILTER (NOT served AND distance2 IS NULL) AS unmatched,
       count(*) FILTER (served AND ecgi = site) / nullif(same_square, 0) AS agreement
FROM (SELECT *, matchType = 'Scell匹配' AS served FROM ncell_report)
JOIN closest USING (id, LteNcEarfcn, LteNcPci)
GROUP BY LteNcEarfcn
