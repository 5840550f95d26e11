-- Weak and interfered reports per square, and which kind marks it.
-- uses: grid_assign
SELECT id, xIndex, yIndex, count(*) AS reports,
       count(*) FILTER (rsrp < -110) AS weak_reports, avg(rsrp) AS mean_rsrp,
       count(*) FILTER (rsrp >= -110 AND rsrq < -12) AS interfered_reports, avg(rsrq) AS mean_rsrq,
       CASE WHEN reports < 3 THEN 'unknown'
            WHEN 10 * weak_reports > 3 * reports THEN 'weak'
            WHEN 10 * interfered_reports > 3 * reports THEN 'interfered'
            ELSE 'good' END AS diagnosis
FROM (
    SELECT id, xIndex, yIndex, ecgi, reportid, max(LteScRSRP) AS rsrp, max(LteScRSRQ) AS rsrq
    FROM grid_assign
    GROUP BY ALL
)
GROUP BY id, xIndex, yIndex
