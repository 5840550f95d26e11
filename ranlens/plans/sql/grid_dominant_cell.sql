-- The two leading cells of each square.
-- uses: scell_report
SELECT id, len(ranked) AS cells, ranked[1].ecgi AS ecgi, ranked[1].reportNum AS reports,
       ranked[1].LteScRSRP AS rsrp, reports / total AS report_share,
       ranked[2].ecgi AS second_ecgi, ranked[2].LteScRSRP AS second_rsrp
FROM (
    SELECT id, sum(reportNum) AS total,
           list(s ORDER BY reportNum DESC, LteScRSRP DESC, ecgi) AS ranked
    FROM scell_report s
    WHERE ecgi NOT IN ('', 'NIL')
    GROUP BY id
)
