-- Neighbour codes that stand for several cells.
-- uses: line_targets
SELECT source_ecgi, LteNcEarfcn AS earfcn, LteNcPci AS pci,
       list_sort(list(DISTINCT target_ecgi)) AS targets,
       count(DISTINCT line_no) AS line_count, count(DISTINCT id) AS squares
FROM line_targets
WHERE regexp_full_match(LteNcEarfcn, '[0-9]+') AND regexp_full_match(LteNcPci, '[0-9]+')
GROUP BY ALL
HAVING count(DISTINCT target_ecgi) >= 2
