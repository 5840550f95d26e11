-- The busiest of the 93 windows of each node's day.
-- uses: event_archive
WITH windows AS (
    SELECT mme_info, local_date, count(*) AS day_events,
           epoch_ms(local_date::TIMESTAMP) - 28800000 + unnest(range(93)) * 900000 AS start_ms
    FROM event_archive
    GROUP BY mme_info, local_date
)
SELECT mme_info, local_date, day_events, start_ms, count(*) AS busy_events,
       count(*) FILTER (result = 'SUCCESS') / count(*) AS success_rate
FROM windows JOIN event_archive USING (mme_info, local_date)
WHERE event_ms >= start_ms AND event_ms < start_ms + 3600000
GROUP BY mme_info, local_date, day_events, start_ms
QUALIFY row_number() OVER (PARTITION BY mme_info, local_date ORDER BY count(*) DESC, start_ms) = 1
