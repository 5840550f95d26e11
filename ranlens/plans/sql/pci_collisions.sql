-- Pairs of cells with one carrier and code in one square.
-- uses: scell_report
SELECT LteScEarfcn AS earfcn, LteScPci AS pci, a.ecgi AS ecgi_a, b.ecgi AS ecgi_b,
       count(*) AS squares,
       sum(a.reportNum)::BIGINT AS reports_a, sum(b.reportNum)::BIGINT AS reports_b
FROM scell_report a JOIN scell_report b USING (id, LteScEarfcn, LteScPci)
WHERE a.ecgi < b.ecgi AND a.ecgi NOT IN ('', 'NIL') AND b.ecgi NOT IN ('', 'NIL')
  AND regexp_full_match(LteScEarfcn, '[0-9]+') AND regexp_full_match(LteScPci, '[0-9]+')
GROUP BY ALL
