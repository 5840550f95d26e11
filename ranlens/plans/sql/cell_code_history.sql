-- Each cell's runs of measured days with the same most frequent carrier and code.
-- uses: measurement_fields
WITH days AS (
    SELECT f[6] AS ecgi, left(folder, 8) AS day, TRY_CAST(f[17] AS INTEGER) AS earfcn,
           TRY_CAST(f[18] AS INTEGER) AS pci, count(*) AS lines
    FROM measurement_fields
    WHERE ecgi NOT IN ('', 'NIL')
      AND regexp_full_match(f[17], '[0-9]{1,9}') AND regexp_full_match(f[18], '[0-9]{1,9}')
    GROUP BY ecgi, day, earfcn, pci
    QUALIFY row_number() OVER (PARTITION BY ecgi, day ORDER BY lines DESC, earfcn, pci) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ecgi ORDER BY day)
              - row_number() OVER (PARTITION BY ecgi, earfcn, pci ORDER BY day) AS run
    FROM days
)
SELECT ecgi, (row_number() OVER (PARTITION BY ecgi ORDER BY min(day)))::INTEGER AS version,
       earfcn, pci, min(day) AS first_day, max(day) AS last_day, sum(lines)::BIGINT AS line_count
FROM runs
GROUP BY ecgi, earfcn, pci, run
