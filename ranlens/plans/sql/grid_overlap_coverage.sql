-- Rivals on the serving carrier, per square.
-- uses: measurement_reports
SELECT id, count(*) AS reports, count(*) FILTER (rivals >= 3) AS overlapped,
       overlapped / reports AS overlap_share, avg(rivals) AS mean_rivals
FROM (
    SELECT id, len([n FOR n IN neighbours IF n.earfcn = r.earfcn AND n.rsrp >= r.rsrp - 6]) AS rivals
    FROM measurement_reports r
    WHERE rsrp >= -110 AND regexp_full_match(earfcn, '[0-9]+')
)
GROUP BY id
