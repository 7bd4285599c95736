-- uses: filed_weeks, loaded_insert_lines, corrected_reports
WITH reports AS (
    SELECT * FROM revenue_reports ANTI JOIN corrected_reports USING (id)
    UNION ALL BY NAME
    SELECT corrected_reports.*, country FROM corrected_reports JOIN revenue_reports USING (id)
    UNION ALL BY NAME
    SELECT * FROM loaded_insert_lines
), totals AS (
    SELECT film_id, upper(country) AS country, year, month(tuesday) AS month, sum(gross_profit) AS takings, max(gross_up_to_date) AS total
    FROM reports LEFT JOIN filed_weeks USING (year, week)
    GROUP BY ALL
), months AS (
    SELECT year, month,
           CASE sign(total - previous) WHEN 1 THEN total - previous WHEN -1 THEN takings WHEN 0 THEN NULL
                ELSE if(month > 0, total, NULL) END AS amount
    FROM totals
    LEFT JOIN (SELECT film_id, country, year, month + 1 AS month, total AS previous FROM totals) USING (film_id, country, year, month)
)
SELECT ['Winter', 'Spring', 'Summer', 'Autumn'][coalesce(month, 1) % 12 // 3 + 1] AS season,
       CAST(sum(amount) FILTER (year = 2022) AS BIGINT) AS years_ago_4,
       CAST(sum(amount) FILTER (year = 2023) AS BIGINT) AS years_ago_3,
       CAST(sum(amount) FILTER (year = 2024) AS BIGINT) AS years_ago_2,
       CAST(sum(amount) FILTER (year = 2025) AS BIGINT) AS years_ago_1,
       CAST(sum(amount) FILTER (year = 2026) AS BIGINT) AS current_year
FROM months
GROUP BY ALL
