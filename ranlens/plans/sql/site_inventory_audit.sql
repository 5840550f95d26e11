-- Measured cells against listed cells.
-- uses: measurement_parse
WITH pairs AS (
    SELECT ecgi,
           TRY_CAST(regexp_extract(LteScEarfcn, '^[0-9]{1,9}$') AS INTEGER) AS earfcn,
           TRY_CAST(regexp_extract(LteScPci, '^[0-9]{1,9}$') AS INTEGER) AS pci,
           count(*) AS n
    FROM measurement_parse
    GROUP BY ALL
), seen AS (
    SELECT *, sum(n) OVER (PARTITION BY ecgi) AS total
    FROM pairs
    WHERE earfcn IS NOT NULL AND pci IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ecgi ORDER BY n DESC, earfcn, pci) = 1
), listed AS (
    SELECT *, count(*) OVER (PARTITION BY ecgi) AS total
    FROM (SELECT id, regexp_extract(ecgi, '([^-]*-)?[^-]*$') AS ecgi, earfcn, pci FROM site_lte)
    QUALIFY id = max(id) OVER (PARTITION BY ecgi)
)
SELECT ecgi, coalesce(s.total, 0)::BIGINT AS line_count, coalesce(l.total, 0) AS site_rows,
       s.earfcn AS seen_earfcn, s.pci AS seen_pci, l.earfcn AS listed_earfcn, l.pci AS listed_pci,
       CASE WHEN site_rows = 0 THEN 'unlisted'
            WHEN line_count = 0 THEN 'silent'
            WHEN s.earfcn = l.earfcn AND s.pci = l.pci THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM seen s FULL JOIN listed l USING (ecgi)
WHERE ecgi NOT IN ('', 'NIL')
