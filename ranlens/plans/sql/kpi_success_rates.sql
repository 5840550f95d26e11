-- Attempts and successes per hour, KPI, node and area.
-- uses: kpi_samples, event_archive
SELECT hour_ms, application, e.mme_info, e.tac, count(*) AS attempts,
       sum(success)::BIGINT AS successes, sum(success) / count(*) AS success_rate
FROM kpi_samples JOIN event_archive e USING (event_name, row_key)
GROUP BY ALL
