-- Strong neighbours with the serving carrier and the serving code modulo 3.
-- uses: measurement_reports, report_entries
WITH entries AS (
    SELECT id, ecgi, reportid, total, list_transform(
        [earfcn, pci, LteNcEarfcn, LteNcPci],
        lambda text: TRY_CAST(regexp_extract(text, '^[0-9]{1,9}$') AS INTEGER)
    ) AS codes
    FROM (SELECT *, count(*) OVER (PARTITION BY ecgi) AS total FROM measurement_reports)
    JOIN report_entries USING (id, ecgi, reportid)
    WHERE ecgi NOT IN ('', 'NIL') AND heard >= rsrp - 6
)
SELECT ecgi, codes[3] AS earfcn, codes[4] AS neighbour_pci,
       count(DISTINCT (id, reportid)) AS clash_reports, count(DISTINCT id) AS squares,
       count(DISTINCT (id, reportid)) / max(total) AS clash_share
FROM entries
WHERE codes[1] = codes[3] AND codes[2] % 3 = codes[4] % 3
GROUP BY ALL
