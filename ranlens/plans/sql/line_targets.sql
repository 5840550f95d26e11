-- Each placed line, numbered, with every other cell that its neighbour stands for.
-- uses: grid_assign, ncell_report
SELECT line_no, id, l.ecgi AS source_ecgi, n.ecgi AS target_ecgi,
       LteNcEarfcn, LteNcPci, l.LteNcRSRP, LteScRSRP
FROM (SELECT *, row_number() OVER () AS line_no FROM grid_assign) l
JOIN ncell_report n USING (id, LteNcEarfcn, LteNcPci)
WHERE l.ecgi != n.ecgi AND l.ecgi NOT IN ('', 'NIL') AND n.ecgi NOT IN ('', 'NIL')
