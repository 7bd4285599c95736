-- Needs the mapping of unify_country_names as the table country_names.
WITH partner AS (
    SELECT film_id, unified_country AS market, date, max(gross_up_to_date) AS theirs
    FROM partner_reports JOIN country_names USING (country) WHERE date IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT film_id, unified_country AS market, date, max(gross_up_to_date) AS ours
    FROM revenue_reports JOIN country_names USING (country) WHERE date IS NOT NULL GROUP BY ALL
)
SELECT film_id, market, count(*) FILTER (theirs = ours) AS equal_days, count(*) FILTER (theirs <> ours) AS differing_days,
       count(*) FILTER (ours IS NULL) AS partner_only_days, count(*) FILTER (theirs IS NULL) AS stored_only_days,
       first(date ORDER BY abs(theirs - ours) DESC, date) FILTER (theirs <> ours) AS gap_date,
       first(theirs - ours ORDER BY abs(theirs - ours) DESC, date) FILTER (theirs <> ours) AS gap
FROM partner FULL JOIN stored USING (film_id, market, date)
GROUP BY ALL
HAVING count(theirs) > 0
