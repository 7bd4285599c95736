-- uses: daily_totals
WITH starts AS (
    SELECT film_id, country, date, CAST(date - previous_date AS INTEGER) AS gap_days,
           CAST(row_number() OVER (PARTITION BY film_id, country ORDER BY date) AS INTEGER) AS spell_no
    FROM daily_totals WHERE previous_date IS NULL OR date - previous_date > 14
)
SELECT film_id, country, spell_no, min(date) AS first_date, max(date) AS last_date, count(*) AS report_days,
       CAST(sum(day_gross) AS BIGINT) AS gross, gap_days
FROM daily_totals ASOF JOIN starts USING (film_id, country, date)
GROUP BY ALL
