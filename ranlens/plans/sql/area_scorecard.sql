-- Success rates and coverage per tracking area.
-- uses: kpi_success_rates, measurement_reports, site_positions
WITH rates AS (
    SELECT tac, application, sum(successes) / sum(attempts) AS rate FROM kpi_success_rates GROUP BY ALL
), signalling AS (
    SELECT tac,
           max(rate) FILTER (application = 'ATTACH成功率') AS attach_rate,
           max(rate) FILTER (application = 'Service建立成功率') AS service_rate,
           max(rate) FILTER (application = '专载建立成功率') AS bearer_rate,
           max(rate) FILTER (application = 'TAU成功率') AS tau_rate,
           max(rate) FILTER (application = '寻呼成功率') AS paging_rate
    FROM rates
    GROUP BY tac
), radio AS (
    SELECT tac, count(DISTINCT ecgi) AS cells, count(*) AS reports, avg(rsrp) AS mean_rsrp,
           avg((rsrp < -110)::INTEGER) AS weak_share
    FROM measurement_reports JOIN site_positions USING (ecgi)
    WHERE is_current AND tac IS NOT NULL
    GROUP BY tac
)
SELECT * REPLACE (coalesce(cells, 0) AS cells, coalesce(reports, 0) AS reports)
FROM signalling FULL JOIN radio USING (tac)
