-- How the star of the staged data differs from one that has the delivery too, which only adds rows.
-- uses: updated_star_sizes
SELECT table_name, stored_rows - inserted_rows AS stored_rows, inserted_rows AS missing_rows,
       0::BIGINT AS surplus_rows
FROM updated_star_sizes
