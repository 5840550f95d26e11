-- The first hundred rows of the grid table in text order.
-- uses: grid_summary
SELECT row_number() OVER (ORDER BY id)::INTEGER AS row_no, * FROM grid_summary QUALIFY row_no <= 100
