-- The signal map of each hour folder.
-- uses: grid_assign
SELECT folder, id, count(*) AS line_count, count(DISTINCT [ecgi, reportid]) AS reports,
       avg(LteScRSRP) AS mean_rsrp
FROM grid_assign
GROUP BY ALL
