-- Faults per table and day.
-- uses: event_rows, event_archive
SELECT event_name, local_date, count(*) AS row_count,
       count(*) FILTER (r.mme_info IS NULL OR tai IS NULL) AS null_keys,
       count(*) FILTER (coalesce(r.result, '') NOT IN ('SUCCESS', 'REJECT', 'ABORT', 'IGNORE'))
           AS odd_results,
       count(local_date) FILTER (
           date_id IS DISTINCT FROM local_date OR hour_id IS DISTINCT FROM local_hour::VARCHAR
       ) AS wrong_labels,
       count(*) FILTER (r.written_ms >= hour_ms + 3900000) AS late_rows,
       if(local_date IS NULL, 0, count(*) - count(DISTINCT row_key[9:])) AS redelivered
FROM event_rows r LEFT JOIN event_archive USING (event_name, row_key)
GROUP BY event_name, local_date
