-- uses: ingest_events, landing_runs
SELECT *, batch_id::VARCHAR AS _source_file, make_timestamp(run_no) AS _ingested_at
FROM ingest_events JOIN landing_runs USING (batch_id)
