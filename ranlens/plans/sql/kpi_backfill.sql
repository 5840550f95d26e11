-- The KPI rows of all hours.
-- uses: kpi_samples, event_archive
SELECT local_date AS date_id, local_hour::VARCHAR AS hour_id, event_name AS eventName,
       application, e.mme_info, 'tac' AS parameter, e.tac AS parameterValue,
       count(*) AS totalSample, sum(success)::BIGINT AS succSample
FROM kpi_samples JOIN event_archive e USING (event_name, row_key)
GROUP BY ALL
HAVING succSample > 0
