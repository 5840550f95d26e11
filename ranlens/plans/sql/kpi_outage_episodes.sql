-- Runs of at least two bad hours.
-- uses: kpi_success_rates
WITH bad AS (
    SELECT *, hour_ms // 3600000
              - row_number() OVER (PARTITION BY application, mme_info, tac ORDER BY hour_ms) AS run
    FROM kpi_success_rates
    WHERE 2 * successes < attempts
), episodes AS (
    SELECT application, mme_info, tac, min(hour_ms) AS start_ms, count(*) AS hour_count,
           sum(bad.attempts)::BIGINT AS attempts, sum(bad.attempts - successes)::BIGINT AS failures
    FROM bad
    GROUP BY application, mme_info, tac, run
    HAVING count(*) >= 2
)
SELECT *, (
    SELECT min(hour_ms) FROM kpi_success_rates r
    WHERE r.application = e.application AND r.mme_info = e.mme_info AND r.tac = e.tac
      AND r.hour_ms > e.start_ms AND 2 * r.successes >= r.attempts
) AS recovered_ms
FROM episodes e
