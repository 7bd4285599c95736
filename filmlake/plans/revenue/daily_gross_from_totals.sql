-- uses: daily_totals
SELECT film_id, country, last_day - CAST(unnest(range(span_days)) AS INTEGER) AS date, rise / span_days AS daily_gross, span_days
FROM (SELECT film_id, country, date AS last_day, CAST(date - previous_date AS INTEGER) AS span_days,
             running_total - previous_total AS rise
      FROM daily_totals)
WHERE span_days <= 14 AND rise >= 0
