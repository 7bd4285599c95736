-- uses: daily_totals
SELECT *, 'fell' AS issue FROM daily_totals WHERE running_total < previous_total
UNION ALL
SELECT *, 'stalled' FROM daily_totals WHERE running_total = previous_total AND day_gross > 0
