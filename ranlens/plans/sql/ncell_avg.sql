-- Weighted means per square and neighbour carrier.
-- uses: neighbour_signals
SELECT id, LteNcEarfcn,
       round(sum((10 * LteNcRSRP)::BIGINT * reportNum) / sum(reportNum)) / 10 AS avgRSRP,
       round(sum((10 * LteNcRSRQ)::BIGINT * reportNum) / sum(reportNum)) / 10 AS avgRSRQ,
       sum(reportNum)::BIGINT AS reportNumSum
FROM neighbour_signals
GROUP BY ALL
