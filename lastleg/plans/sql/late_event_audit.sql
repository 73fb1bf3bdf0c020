-- uses: events_behind
SELECT carrier_id, count(*) AS event_count, count(*) FILTER (behind > 30 * 60e6) AS late_count,
    count(*) FILTER (behind > 30 * 60e6 AND status = 'DELIVERED') AS late_delivered_count,
    quantile_cont(date_diff('microsecond', event_timestamp_parsed, _ingested_at), 0.5) / 60e6 AS median_lag_minutes
FROM events_behind
GROUP BY ALL
