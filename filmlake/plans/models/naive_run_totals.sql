-- The held-out runs, predicted by the training runs' usual multiplier.
-- uses: opening_week_multiplier
SELECT film_id, run.country, opening_gross, total_gross,
       opening_gross * exp(avg(ln(multiplier)) FILTER (year < 2025) OVER ()) AS naive
FROM opening_week_multiplier AS run JOIN films USING (film_id)
WHERE opening_gross > 0
QUALIFY year >= 2025
