-- Each cell's days walked through in order; the gaps after its active ones are its silences.
-- uses: measurement_fields
WITH RECURSIVE dated AS (
    SELECT f[6] AS ecgi,
           try_strptime(regexp_extract(folder, '^[0-9]{8}'), '%Y%m%d')::DATE AS landed,
           try_strptime(regexp_extract(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), '%Y-%m-%d')::DATE
               AS reported,
           least(reported, landed) AS own_day
    FROM measurement_fields WHERE ecgi NOT IN ('', 'NIL') AND own_day IS NOT NULL
), data_end AS (
    SELECT coalesce(max(own_day) FILTER (reported IS NOT NULL), max(own_day)) AS through FROM dated
), days AS (
    SELECT ecgi, least(own_day, through) AS day, count(*) AS n,
           row_number() OVER (PARTITION BY ecgi ORDER BY day) AS step
    FROM dated, data_end GROUP BY ecgi, day
), walk AS (
    SELECT ecgi, step, day, true AS active, [n] AS recent FROM days WHERE step = 1
    UNION ALL
    SELECT days.ecgi, days.step, days.day,
           5 * n >= list_sort(recent)[(len(recent) + 1) // 2] AS busy,
           if(busy, list_prepend(n, recent)[:7], recent)
    FROM walk JOIN days ON days.ecgi = walk.ecgi AND days.step = walk.step + 1
)
SELECT ecgi, day + 1 AS first_day, coalesce(back_on - 1, through) AS last_day,
       list_sort(recent)[(len(recent) + 1) // 2] AS usual_lines,
       back_on IS NULL AS ongoing, (last_day - day)::INTEGER AS silent_days
FROM (SELECT *, lead(day) OVER (PARTITION BY ecgi ORDER BY day) AS back_on FROM walk WHERE active),
     data_end
WHERE silent_days > 0
