-- uses: state_history
SELECT version, kept, CASE WHEN kept THEN row_count END AS row_count
FROM (SELECT *, version > max(version) OVER () - 2 AS kept FROM state_history)
