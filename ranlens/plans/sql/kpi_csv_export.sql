-- The export reads back as the table it was made from.
-- uses: kpi_backfill
FROM kpi_backfill
