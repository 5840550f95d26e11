-- The stream ends with the table that the batch job computes.
-- uses: kpi_backfill
FROM kpi_backfill
