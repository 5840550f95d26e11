-- The ten worst areas per day and KPI.
-- uses: kpi_daily_rollup
WITH listed AS (
    SELECT local_date, application,
           row_number() OVER (
               PARTITION BY local_date, application ORDER BY success_rate, attempts DESC, tac
           )::INTEGER AS place,
           tac, attempts, successes, success_rate
    FROM kpi_daily_rollup
    WHERE grain = 'area' AND attempts >= 20 AND successes < attempts
    QUALIFY place <= 10
), entered AS (
    SELECT a.application, a.tac, a.local_date
    FROM listed a ANTI JOIN listed b
      ON a.application = b.application AND a.tac = b.tac
     AND a.local_date::DATE = b.local_date::DATE + 1
)
SELECT l.*, (l.local_date::DATE - e.local_date::DATE + 1)::INTEGER AS days_listed
FROM listed l ASOF JOIN entered e
  ON l.application = e.application AND l.tac = e.tac AND l.local_date >= e.local_date
