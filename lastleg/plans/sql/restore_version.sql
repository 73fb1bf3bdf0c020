-- uses: state_versions
SELECT * REPLACE ((SELECT max(version) + 1 FROM state_versions) AS version)
FROM state_versions s
WHERE s.version = (SELECT least(3, max(version)) FROM state_versions)
