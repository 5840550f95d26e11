-- The KPI rows of the rows labelled 2018-11-05, hour 9.
-- uses: kpi_samples
SELECT date_id, hour_id, event_name AS eventName, application, mme_info,
       'tac' AS parameter, tac AS parameterValue,
       count(*) AS totalSample, sum(success)::BIGINT AS succSample
FROM kpi_samples
WHERE date_id = '2018-11-05' AND hour_id = '9'
GROUP BY ALL
HAVING succSample > 0
