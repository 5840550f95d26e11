-- The fate of the lines per station and day.
-- uses: measurement_quarantine, measurement_parse, grid_assign
SELECT enb_id, left(folder, 8) AS folder_day,
       count(*) FILTER (kind = 'line') AS line_count,
       count(*) FILTER (kind = 'malformed') AS malformed,
       line_count - malformed - count(*) FILTER (kind = 'usable') AS missing,
       count(*) FILTER (kind = 'usable') - count(*) FILTER (kind = 'placed') AS off_grid,
       count(*) FILTER (kind = 'placed') AS placed,
       line_count - count(*) FILTER (kind = 'first') AS repeats
FROM (
    SELECT enb_id, folder, 'line' AS kind FROM mro_lines
    UNION ALL SELECT enb_id, folder, 'malformed' FROM measurement_quarantine
    UNION ALL SELECT enb_id, folder, 'usable' FROM measurement_parse
    UNION ALL SELECT enb_id, folder, 'placed' FROM grid_assign
    UNION ALL SELECT enb_id, min(folder), 'first' FROM mro_lines GROUP BY enb_id, line
)
GROUP BY enb_id, folder_day
