-- Hours more than a fifth below the rate of the 24 hours before.
-- uses: kpi_success_rates
WITH hours AS (
    SELECT hour_ms, application, tac,
           sum(attempts)::BIGINT AS attempts, sum(successes)::BIGINT AS successes
    FROM kpi_success_rates
    GROUP BY ALL
), compared AS (
    SELECT h.*, sum(b.attempts)::BIGINT AS base_attempts, sum(b.successes)::BIGINT AS base_successes
    FROM hours h JOIN hours b USING (application, tac)
    WHERE h.hour_ms - b.hour_ms BETWEEN 3600000 AND 24 * 3600000
    GROUP BY ALL
)
SELECT *, base_successes / base_attempts - successes / attempts AS rate_drop
FROM compared
WHERE attempts >= 5 AND base_attempts >= 20
  AND 5 * (base_successes * attempts - successes * base_attempts) > attempts * base_attempts
