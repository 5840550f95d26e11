-- Which cell hears which.
-- uses: line_targets
SELECT source_ecgi, target_ecgi, count(*) AS line_count, count(DISTINCT id) AS squares,
       count(*) FILTER (LteNcRSRP > LteScRSRP) AS stronger_lines, avg(LteNcRSRP) AS mean_rsrp,
       EXISTS (
           FROM line_targets b WHERE b.source_ecgi = a.target_ecgi AND b.target_ecgi = a.source_ecgi
       ) AS mutual
FROM line_targets a
GROUP BY source_ecgi, target_ecgi
