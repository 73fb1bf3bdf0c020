-- uses: clean_events
SELECT date_trunc('hour', event_timestamp_parsed) AS window_start, carrier_id, status, count(*) AS event_count
FROM clean_events
GROUP BY ALL
