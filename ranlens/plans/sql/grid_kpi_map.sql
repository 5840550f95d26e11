-- Each event once per KPI, shared among the squares of its cell or else put on square -1.
-- uses: event_archive, scell_report
WITH traced AS (
    FROM event_cells
    QUALIFY row_number() OVER (PARTITION BY event_name, row_key ORDER BY trace_id DESC) = 1
), shares AS (
    SELECT ecgi, id, reportNum / sum(reportNum) OVER (PARTITION BY ecgi) AS share
    FROM scell_report WHERE ecgi NOT IN ('', 'NIL')
)
SELECT local_date, application, coalesce(id, -1) AS id, fsum(coalesce(share, 1)) AS attempts,
       fsum(if(result = 'SUCCESS', coalesce(share, 1), 0)) AS successes,
       successes / attempts AS success_rate
FROM event_archive
JOIN (VALUES ('L_ATTACH', 'ATTACH成功率'),
             ('L_SERVICE_REQUEST', 'Service建立成功率'),
             ('L_DEDICATED_BEARER_ACTIVATE', '专载建立成功率'),
             ('L_TAU', 'TAU成功率'),
             ('L_SERVICE_REQUEST', '寻呼成功率')) AS kpis(event_name, application) USING (event_name)
LEFT JOIN traced USING (event_name, row_key)
LEFT JOIN shares USING (ecgi)
WHERE application != '寻呼成功率' OR l_service_req_trigger != 'UE'
GROUP BY 1, 2, 3
