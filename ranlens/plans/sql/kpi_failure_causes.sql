-- The share of attempts that ended with each kind of failure, per node and in the network.
-- uses: kpi_samples, event_archive
WITH counted AS (
    SELECT local_date, application, e.mme_info,
           if(result IN ('SUCCESS', 'REJECT', 'ABORT', 'IGNORE'), result, 'OTHER') AS cause,
           count(*) AS failures
    FROM kpi_samples JOIN event_archive e USING (event_name, row_key)
    GROUP BY ALL
)
SELECT *,
       sum(failures) OVER (PARTITION BY local_date, application, cause)
           / sum(failures) OVER (PARTITION BY local_date, application) AS network_share,
       failures / sum(failures) OVER (PARTITION BY local_date, application, mme_info) AS node_share
FROM counted
QUALIFY cause != 'SUCCESS'
