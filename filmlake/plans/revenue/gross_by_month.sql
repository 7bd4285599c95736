-- uses: monthly_gross
SELECT month,
       CAST(sum(monthly_gross) FILTER (year = 2022) AS BIGINT) AS years_ago_4,
       CAST(sum(monthly_gross) FILTER (year = 2023) AS BIGINT) AS years_ago_3,
       CAST(sum(monthly_gross) FILTER (year = 2024) AS BIGINT) AS years_ago_2,
       CAST(sum(monthly_gross) FILTER (year = 2025) AS BIGINT) AS years_ago_1,
       CAST(sum(monthly_gross) FILTER (year = 2026) AS BIGINT) AS current_year
FROM monthly_gross
WHERE month IS NOT NULL
GROUP BY month
