-- uses: landed_objects, landing_runs
SELECT batch_id, run_no, count(*) AS row_count FROM landed_objects JOIN landing_runs USING (batch_id) GROUP BY ALL
