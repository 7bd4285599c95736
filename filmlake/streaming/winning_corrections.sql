-- uses: valid_update_lines
SELECT DISTINCT ON (id) id, line_id, film_id, lines.year, lines.week, lines.date, lines.day_of_week,
       lines.gross_profit, lines.screens, lines.gross_up_to_date
FROM valid_update_lines AS lines JOIN revenue_reports USING (id)
ORDER BY line_id DESC
