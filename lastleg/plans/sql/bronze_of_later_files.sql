-- uses: bronze_of_two_runs
SELECT * FROM bronze_of_two_runs WHERE run_no = 2
