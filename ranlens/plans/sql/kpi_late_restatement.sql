-- The KPI rows of all hours, beside what was known 65 minutes after each hour began.
-- uses: kpi_samples, event_archive
WITH counted AS (
    SELECT local_date, local_hour, event_name, application, e.mme_info, e.tac,
           count(*) AS total, sum(success)::BIGINT AS succ,
           count(*) FILTER (e.written_ms < hour_ms + 3900000) AS early_total,
           (sum(success) FILTER (e.written_ms < hour_ms + 3900000))::BIGINT AS early_succ
    FROM kpi_samples JOIN event_archive e USING (event_name, row_key)
    GROUP BY ALL
)
SELECT local_date AS date_id, local_hour::VARCHAR AS hour_id, event_name AS eventName,
       application, mme_info, 'tac' AS parameter, tac AS parameterValue,
       total AS totalSample, succ AS succSample,
       if(early_succ > 0, early_total, NULL) AS firstTotal,
       if(early_succ > 0, early_succ, NULL) AS firstSucc,
       CASE WHEN firstTotal IS NULL THEN 'inserted'
            WHEN firstTotal != total OR firstSucc != succ THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM counted
WHERE succ > 0
