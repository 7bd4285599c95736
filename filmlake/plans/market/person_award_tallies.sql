WITH single AS (
    SELECT person_id, film_id, year, award_id, bool_or(award_result ILIKE 'winner') AS won
    FROM nominations WHERE person_id IS NOT NULL GROUP BY ALL
), streaks AS (
    SELECT person_id, count(DISTINCT year) AS years
    FROM (SELECT *, year - dense_rank() OVER (PARTITION BY person_id ORDER BY year) AS streak FROM single)
    GROUP BY person_id, streak
)
SELECT person_id, count(*) AS nomination_count, count(*) FILTER (won) AS win_count, min(year) FILTER (won) AS first_win_year,
       (SELECT CAST(max(years) AS INTEGER) FROM streaks WHERE streaks.person_id = single.person_id) AS longest_streak,
       count(DISTINCT fold(event_name)) AS festival_count
FROM single LEFT JOIN award_categories ON event_id = award_id
GROUP BY person_id
