-- One row per report.
-- uses: grid_assign, report_entries
FROM (
    SELECT id, ecgi, reportid, xIndex, yIndex, min(folder) AS first_folder,
           min([LteScEarfcn, LteScPci])[1] AS earfcn, min([LteScEarfcn, LteScPci])[2] AS pci,
           max(LteScRSRP) AS rsrp
    FROM grid_assign
    GROUP BY ALL
) JOIN (
    SELECT id, ecgi, reportid, list(
        {earfcn: LteNcEarfcn, pci: LteNcPci, rsrp: heard} ORDER BY heard DESC, LteNcEarfcn, LteNcPci
    ) AS neighbours
    FROM report_entries
    GROUP BY ALL
) USING (id, ecgi, reportid)
