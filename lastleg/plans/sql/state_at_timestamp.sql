-- uses: state_versions, state_history
SELECT *
FROM state_versions
WHERE version = (SELECT max(version) FROM state_history WHERE committed_at <= TIMESTAMP '2024-01-15 09:00:00')
