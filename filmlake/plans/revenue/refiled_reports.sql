WITH dated AS (
    SELECT *, date - CAST(dayofweek(date) AS INTEGER) AS sunday, CAST(strftime(sunday, '%U') AS INTEGER) AS sunday_week,
           CASE WHEN date IS NULL THEN 'skipped'
                WHEN year(sunday) NOT BETWEEN 1901 AND 2155 THEN 'refused'
                WHEN year = year(sunday) AND week = sunday_week AND day_of_week = dayname(date) THEN 'unchanged'
                ELSE 'changed' END AS outcome
    FROM revenue_reports
)
SELECT id, outcome, year, week, date, day_of_week, created_at, updated_at FROM dated WHERE outcome <> 'changed'
UNION ALL
SELECT id, outcome, CAST(year(sunday) AS INTEGER), sunday_week, date, dayname(date), created_at, TIMESTAMP '2027-01-07'
FROM dated WHERE outcome = 'changed'
