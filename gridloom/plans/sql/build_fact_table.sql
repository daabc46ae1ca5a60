-- uses: fact_by_position
SELECT * FROM fact_by_position
