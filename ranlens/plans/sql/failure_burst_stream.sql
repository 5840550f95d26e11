-- Runs of at least five failures at most a minute apart.
-- uses: event_archive
WITH gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY mme_info, tac ORDER BY event_ms) AS gap
    FROM event_archive
    WHERE mme_info IS NOT NULL AND tac IS NOT NULL AND result IS DISTINCT FROM 'SUCCESS'
), runs AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY mme_info, tac ORDER BY event_ms) AS run
    FROM gaps
)
SELECT mme_info, tac, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS failures,
       count(DISTINCT event_name)::INTEGER AS procedures
FROM runs
GROUP BY mme_info, tac, run
HAVING count(*) >= 5
