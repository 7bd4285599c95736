-- The held-out foreign runs, predicted by the training runs' usual ratio to the run at home.
-- uses: run_totals
SELECT film_id, run.country, home.total_gross AS home_gross, run.total_gross,
       home.total_gross * exp(avg(ln(run.total_gross / home.total_gross)) FILTER (year < 2025) OVER ()) AS naive
FROM run_totals AS run JOIN run_totals AS home USING (film_id) JOIN films USING (film_id)
WHERE home.country = upper(films.country) AND run.country <> home.country AND run.total_gross > 0 AND home.total_gross > 0
QUALIFY year >= 2025
