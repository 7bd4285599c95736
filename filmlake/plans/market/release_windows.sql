SELECT CAST(year(int_premier_date) AS INTEGER) AS premiere_year, age_rating, count(*) AS film_count,
       count(*) - count(days) AS undated_count, count(*) FILTER (days < 0) AS negative_count,
       quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days, quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (SELECT *, digital_release_date - int_premier_date AS days FROM details WHERE int_premier_date IS NOT NULL)
GROUP BY ALL
