-- Silent hours of normally active nodes.
-- uses: event_archive
WITH active AS (
    SELECT mme_info, hour_ms, count(*) AS n
    FROM event_archive
    WHERE mme_info IS NOT NULL
    GROUP BY ALL
)
SELECT mme_info, hour_ms + 3600000 AS start_ms,
       lead(hour_ms) OVER (PARTITION BY mme_info ORDER BY hour_ms) AS end_ms,
       (end_ms - start_ms) // 3600000 AS silent_hours, n AS events_before
FROM active
QUALIFY end_ms > start_ms
    AND 2 * count(*) OVER (PARTITION BY mme_info) >= (SELECT count(DISTINCT hour_ms) FROM active)
