-- Strength per square over reports.
-- uses: measurement_reports
SELECT id, xIndex, yIndex, count(*) AS reports, count(*) FILTER (rsrp < -110) AS weak_reports,
       avg(rsrp) AS mean_rsrp,
       list_sort(list(rsrp))[(reports + 19) // 20] AS p05_rsrp,
       list_sort(list(rsrp))[(reports + 1) // 2] AS p50_rsrp,
       reports >= 3 AND weak_reports > 0.3 * reports AS weak
FROM measurement_reports
GROUP BY id, xIndex, yIndex
