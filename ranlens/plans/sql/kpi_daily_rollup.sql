-- Daily totals at four grains.
-- uses: kpi_success_rates
SELECT local_date, application,
       CASE WHEN mme_info IS NULL THEN if(tac IS NULL, 'network', 'area')
            ELSE if(tac IS NULL, 'node', 'node_area') END AS grain,
       mme_info, tac, sum(r.attempts)::BIGINT AS attempts, sum(r.successes)::BIGINT AS successes,
       sum(r.successes) / sum(r.attempts) AS success_rate, count(DISTINCT hour_ms) AS active_hours
FROM (
    SELECT *, strftime(epoch_ms(hour_ms) + INTERVAL 8 HOUR, '%Y-%m-%d') AS local_date
    FROM kpi_success_rates
) r
GROUP BY local_date, application, CUBE (mme_info, tac)
