SELECT currency, ['country_year', 'country', 'year', 'all'][grouping(country, year) + 1] AS level, country, year,
       count(*) AS report_count, count(DISTINCT film_id) AS film_count, CAST(sum(gross_profit) AS BIGINT) AS gross,
       CAST(sum(admissions) AS BIGINT) AS viewers,
       sum(gross_profit) FILTER (admissions > 0) / sum(admissions) FILTER (admissions > 0) AS ticket_price
FROM (SELECT currency, upper(country) AS country, year, film_id, gross_profit, viewers AS admissions FROM revenue_reports)
GROUP BY currency, CUBE (country, year)
