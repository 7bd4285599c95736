-- uses: monthly_gross
SELECT ['Winter', 'Spring', 'Summer', 'Autumn'][coalesce(month, 1) % 12 // 3 + 1] AS season,
       CAST(sum(monthly_gross) FILTER (year = 2022 AND month > 0) AS BIGINT) AS years_ago_4,
       CAST(sum(monthly_gross) FILTER (year = 2023 AND month > 0) AS BIGINT) AS years_ago_3,
       CAST(sum(monthly_gross) FILTER (year = 2024 AND month > 0) AS BIGINT) AS years_ago_2,
       CAST(sum(monthly_gross) FILTER (year = 2025 AND month > 0) AS BIGINT) AS years_ago_1,
       CAST(sum(monthly_gross) FILTER (year = 2026 AND month > 0) AS BIGINT) AS current_year
FROM monthly_gross
GROUP BY ALL
