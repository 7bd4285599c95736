WITH dollars AS (
    SELECT film_id, sum(total) AS gross
    FROM (SELECT film_id, max(gross_up_to_date) AS total FROM revenue_reports WHERE currency = 'USD' GROUP BY film_id, upper(country))
    GROUP BY film_id
)
SELECT genre_id, count(*) AS film_count, CAST(sum(budget) AS BIGINT) AS total_budget, CAST(sum(gross) AS BIGINT) AS total_gross,
       count(*) FILTER (gross >= budget) AS recouped_count, median(gross / budget) AS median_return
FROM details JOIN dollars USING (film_id) JOIN (SELECT DISTINCT * FROM films_genre) USING (film_id)
WHERE budget > 0 AND budget_currency = 'USD'
GROUP BY genre_id
