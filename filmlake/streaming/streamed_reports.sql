-- The reports that the stream adds, without their ids, which depend on the cut into batches.
-- uses: valid_insert_lines
SELECT * EXCLUDE (id) FROM valid_insert_lines
