-- uses: merge_latest
SELECT * EXCLUDE (merge_action) FROM merge_latest
