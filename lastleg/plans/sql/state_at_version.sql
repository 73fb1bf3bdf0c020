-- uses: state_versions
SELECT * EXCLUDE (version) FROM state_versions WHERE version = 3
