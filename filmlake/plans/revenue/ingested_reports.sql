-- uses: valid_insert_lines
WITH accepted AS (
    SELECT * FROM valid_insert_lines
    WHERE length(country) <= 100 AND coalesce(length(city), 0) <= 100 AND coalesce(length(date_comment), 0) <= 255
      AND coalesce(screens, 0) <= 4294967295 AND (id IS NULL OR id NOT IN (SELECT id FROM revenue_reports))
    QUALIFY id IS NULL OR line_id = min(line_id) OVER (PARTITION BY id)
)
SELECT * REPLACE (coalesce(id,
           (SELECT coalesce(max(id), 0) FROM (SELECT id FROM revenue_reports UNION ALL SELECT id FROM accepted))
           + row_number() OVER (PARTITION BY id ORDER BY line_id)) AS id)
FROM accepted
