-- Squares whose busiest carrier is not the strongest.
-- uses: scell_avg, ncell_avg
WITH serving AS (
    FROM scell_avg
    WHERE regexp_full_match(LteScEarfcn, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reportNumSum DESC, LteScEarfcn) = 1
)
SELECT id, LteScEarfcn AS serving_earfcn, s.reportNumSum AS reports, s.avgRSRP AS serving_rsrp,
       LteNcEarfcn AS better_earfcn, n.reportNumSum AS better_lines, n.avgRSRP AS better_rsrp,
       round(n.avgRSRP - s.avgRSRP, 1) AS gain_db
FROM serving s JOIN ncell_avg n USING (id)
WHERE regexp_full_match(LteNcEarfcn, '[0-9]+') AND LteNcEarfcn != LteScEarfcn
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n.avgRSRP DESC, LteNcEarfcn) = 1 AND gain_db > 0
