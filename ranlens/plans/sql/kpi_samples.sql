-- Each row of a known node and area, once for every KPI it counts under.
-- uses: event_rows
SELECT event_name, row_key, date_id, hour_id, application, mme_info, written_ms,
       string_split(tai, '-')[-1] AS tac,
       (result IS NOT DISTINCT FROM 'SUCCESS')::INTEGER AS success
FROM event_rows
JOIN (VALUES ('L_ATTACH', 'ATTACH成功率'),
             ('L_SERVICE_REQUEST', 'Service建立成功率'),
             ('L_DEDICATED_BEARER_ACTIVATE', '专载建立成功率'),
             ('L_TAU', 'TAU成功率'),
             ('L_SERVICE_REQUEST', '寻呼成功率')) AS kpis(event_name, application) USING (event_name)
WHERE mme_info IS NOT NULL AND tai IS NOT NULL
  AND (application != '寻呼成功率' OR l_service_req_trigger != 'UE')
