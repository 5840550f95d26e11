-- The malformed lines.
-- uses: measurement_fields
SELECT enb_id, folder, line, if(len(f) < 36, 'short', 'bad_number') AS reason,
       len(f)::INTEGER AS field_count,
       if(len(f) < 36, NULL, list_filter([8, 9, 10, 11, 34, 35], lambda i: n[i + 1] IS NULL)[1])
           AS bad_field
FROM measurement_fields
WHERE len(f) < 36
   OR ('NIL' NOT IN (f[9], f[10], f[35], f[36]) AND list_count(n[9:12] || n[35:36]) < 6)
