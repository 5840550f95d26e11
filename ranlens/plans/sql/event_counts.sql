-- Rows per table and salt.
-- uses: event_rows, event_archive
SELECT event_name, salt, sum(n)::BIGINT AS row_count,
       (sum(sum(n)) OVER (PARTITION BY event_name))::BIGINT AS table_rows,
       row_count / table_rows AS table_share,
       if(salt IS NULL, NULL, max(n)) AS peak_hour_rows
FROM (
    SELECT event_name, salt, hour_ms, count(*) AS n
    FROM event_rows LEFT JOIN event_archive USING (event_name, row_key)
    GROUP BY ALL
)
GROUP BY event_name, salt
