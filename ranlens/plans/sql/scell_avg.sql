-- Weighted means per square and serving carrier.
-- uses: scell_report
SELECT id, LteScEarfcn,
       round(sum((10 * LteScRSRP)::BIGINT * reportNum) / sum(reportNum)) / 10 AS avgRSRP,
       round(sum((10 * LteScRSRQ)::BIGINT * reportNum) / sum(reportNum)) / 10 AS avgRSRQ,
       sum(reportNum)::BIGINT AS reportNumSum
FROM scell_report
GROUP BY ALL
