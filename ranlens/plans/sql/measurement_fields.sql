-- Each line's fields as text (f) and as numbers (n), both counted from 1.
SELECT enb_id, folder, line, string_split(line, '|') AS f,
       list_transform(f[:36], lambda text: list_filter([TRY_CAST(regexp_extract(
           text, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1
       ) AS DOUBLE)], lambda value: isfinite(value))[1]) AS n
FROM mro_lines
