-- uses: added_categories, appended_nominations
WITH category_ids AS (
    SELECT id FROM award_categories UNION ALL SELECT id FROM added_categories
), nomination_ids AS (
    SELECT id, true AS stored FROM nominations UNION ALL SELECT id, false FROM appended_nominations
)
SELECT stage, (SELECT count(*) FROM category_ids) AS category_rows,
       (SELECT count(*) FROM nomination_ids WHERE stored OR stage <> 'stopped') AS nomination_rows,
       (SELECT max(id) FROM category_ids) AS max_category_id,
       (SELECT max(id) FROM nomination_ids WHERE stored OR stage <> 'stopped') AS max_nomination_id
FROM unnest(['stopped', 'resumed', 'repeated']) AS stages(stage)
