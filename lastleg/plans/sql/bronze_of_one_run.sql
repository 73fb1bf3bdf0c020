-- uses: bronze_of_two_runs
SELECT * REPLACE (make_timestamp(0) AS _ingested_at) FROM bronze_of_two_runs
