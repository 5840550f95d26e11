-- Percentiles of the seconds between an event and its write, per table and day.
-- uses: event_archive
WITH ranked AS (
    SELECT event_name, local_date, ceil((written_ms::DOUBLE - event_ms) / 1000)::BIGINT AS lag_s,
           100 * row_number() OVER (one_day ORDER BY lag_s) // count(*) OVER one_day AS reached
    FROM event_archive
    WINDOW one_day AS (PARTITION BY event_name, local_date)
)
SELECT event_name, local_date, count(*) AS event_count,
       min(lag_s) FILTER (reached >= 50) AS p50_lag_s,
       min(lag_s) FILTER (reached >= 95) AS p95_lag_s,
       min(lag_s) FILTER (reached >= 99) AS p99_lag_s,
       max(lag_s) AS max_lag_s
FROM ranked
GROUP BY ALL
