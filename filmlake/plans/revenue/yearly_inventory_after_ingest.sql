-- uses: ingested_reports
SELECT year, upper(country) AS country, count(*) AS report_count, min(id) AS min_id, max(id) AS max_id,
       CAST(sum(gross_profit) AS BIGINT) AS gross, max(updated_at) AS last_updated_at
FROM (FROM revenue_reports UNION ALL BY NAME FROM ingested_reports)
GROUP BY ALL
