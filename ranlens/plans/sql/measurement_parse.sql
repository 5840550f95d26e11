-- The usable lines.
-- uses: measurement_fields
SELECT enb_id, folder, f[6] AS ecgi, f[7] AS reportid,
       n[9] AS LteScRSRP, n[10] AS LteNcRSRP, n[11] AS LteScRSRQ, n[12] AS LteNcRSRQ,
       f[17] AS LteScEarfcn, f[18] AS LteScPci, f[19] AS LteNcEarfcn, f[20] AS LteNcPci,
       n[35] AS UELongitude, n[36] AS UELatitude
FROM measurement_fields
WHERE list_count(n[9:12] || n[35:36]) = 6
