-- Inventory rows per square, -1 standing for none.
-- uses: site_squares
SELECT coalesce(q.id, -1) AS id, coalesce(q.xIndex, -1) AS xIndex, coalesce(q.yIndex, -1) AS yIndex,
       count(*) AS site_rows, count(DISTINCT earfcn) AS carriers
FROM site_lte s LEFT JOIN site_squares q ON s.id = site_id
GROUP BY ALL
