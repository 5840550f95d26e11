-- The rates of promptly written events, for the hours that ended 20 minutes before the latest.
-- uses: kpi_samples, event_archive
WITH accepted AS (FROM event_archive WHERE abs(written_ms::HUGEINT - event_ms) <= 600000)
SELECT hour_ms, application, e.mme_info, e.tac, count(*) AS attempts,
       sum(success)::BIGINT AS successes, sum(success) / count(*) AS success_rate
FROM kpi_samples JOIN accepted e USING (event_name, row_key)
WHERE hour_ms + 4800000 <= (SELECT max(event_ms) FROM accepted)
GROUP BY ALL
