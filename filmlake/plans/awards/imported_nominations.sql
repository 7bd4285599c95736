-- uses: appended_nominations
SELECT * EXCLUDE (award_id) FROM appended_nominations
