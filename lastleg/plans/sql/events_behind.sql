-- uses: clean_events
SELECT *, date_diff('microsecond', event_timestamp_parsed, max(event_timestamp_parsed) OVER earlier_loads) AS behind
FROM clean_events
WINDOW earlier_loads AS (ORDER BY _ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
