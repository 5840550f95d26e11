-- The KPI rows of 2018-11-05, 9 to 10 o'clock, under the labels most of their events carry.
-- uses: kpi_samples, event_archive
WITH labelled AS (
    SELECT event_name, application, k.mme_info, k.tac, date_id, hour_id,
           count(*) AS n, sum(success) AS successes
    FROM kpi_samples k JOIN event_archive USING (event_name, row_key)
    WHERE local_date = '2018-11-05' AND local_hour = 9
    GROUP BY ALL
)
SELECT date_id, hour_id, event_name AS eventName, application, mme_info,
       'tac' AS parameter, tac AS parameterValue,
       (sum(n) OVER series)::BIGINT AS totalSample,
       (sum(successes) OVER series)::BIGINT AS succSample
FROM labelled
WINDOW series AS (PARTITION BY application, mme_info, tac)
QUALIFY succSample > 0 AND row_number() OVER (series ORDER BY n DESC, date_id DESC, hour_id DESC) = 1
