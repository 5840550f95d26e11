-- Each square's day beside the one before.
-- uses: measurement_reports
WITH days AS (
    SELECT id, left(first_folder, 8) AS day, count(*) AS reports, avg(rsrp) AS rsrp,
           list(DISTINCT ecgi) AS cells
    FROM measurement_reports
    GROUP BY ALL
)
SELECT a.id, a.day AS folder_day, b.day AS previous_day, a.reports, b.reports AS previous_reports,
       a.rsrp AS mean_rsrp, b.rsrp AS previous_rsrp,
       len(b.cells) - len(list_intersect(a.cells, b.cells)) AS cells_lost,
       len(a.cells) - len(list_intersect(a.cells, b.cells)) AS cells_gained
FROM days a ASOF JOIN days b ON a.id = b.id AND a.day > b.day
