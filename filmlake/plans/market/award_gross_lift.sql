WITH wins AS (
    SELECT DISTINCT film_id, CAST(make_timestamp(CAST(win_announcement_time AS BIGINT) * 1000000) AS DATE) AS win_date
    FROM awards JOIN details ON imdb_reference = const
    WHERE is_winner ILIKE 'true' AND win_announcement_time IS NOT NULL
)
SELECT *, gross_after / nullif(gross_before, 0) AS lift
FROM (SELECT film_id, win_date,
             CAST(coalesce(sum(gross_profit) FILTER (date BETWEEN win_date - 28 AND win_date - 1), 0) AS BIGINT) AS gross_before,
             CAST(coalesce(sum(gross_profit) FILTER (date BETWEEN win_date AND win_date + 27), 0) AS BIGINT) AS gross_after
      FROM wins LEFT JOIN revenue_reports USING (film_id) GROUP BY ALL)
