SELECT * EXCLUDE (_last_updated) REPLACE (
    make_timestamp(epoch_us(event_timestamp_parsed)) AS event_timestamp_parsed,
    make_timestamp(epoch_us(estimated_delivery_ts_parsed)) AS estimated_delivery_ts_parsed)
FROM stored_state
