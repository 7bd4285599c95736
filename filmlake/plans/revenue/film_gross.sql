-- uses: run_totals
SELECT film_id, CAST(sum(total_gross) AS BIGINT) AS gross, count(*) AS country_count FROM run_totals GROUP BY film_id
