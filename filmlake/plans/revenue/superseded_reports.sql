SELECT id, first_value(id) OVER versions AS kept_id,
       gross_profit = first_value(gross_profit) OVER versions
       AND gross_up_to_date = first_value(gross_up_to_date) OVER versions AS same_amounts
FROM revenue_reports
WINDOW versions AS (PARTITION BY film_id, upper(country), city, year, week, date ORDER BY updated_at DESC NULLS LAST, id DESC)
QUALIFY id <> kept_id
