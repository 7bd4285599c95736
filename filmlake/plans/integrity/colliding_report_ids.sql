SELECT line_id, id, if(stored, 'stored', 'repeated') AS reason,
       count(*) OVER (PARTITION BY id) AS line_count, min(line_id) OVER (PARTITION BY id) AS first_line_id
FROM (SELECT DISTINCT line_id, id, id IN (SELECT id FROM revenue_reports) AS stored
      FROM revenue_feed WHERE op = 'insert' AND id IS NOT NULL)
QUALIFY stored OR line_count > 1
