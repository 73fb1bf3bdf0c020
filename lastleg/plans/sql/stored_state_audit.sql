-- uses: latest_per_shipment, stored_rows, merge_latest
SELECT shipment_id,
    CASE WHEN merge_action = 'inserted' THEN 'MISSING'
        WHEN merge_action = 'updated' THEN 'STALE'
        WHEN merge_action = 'untouched' THEN 'NO_EVENTS'
        WHEN s.event_timestamp_parsed > l.event_timestamp_parsed THEN 'AHEAD'
        WHEN s.event_timestamp_parsed = l.event_timestamp_parsed THEN 'CONFLICT'
        ELSE 'UNDATED' END AS finding,
    merge_action IN ('inserted', 'updated') AS mended_by_merge,
    s.status AS stored_status, l.status AS latest_status,
    s.event_timestamp_parsed AS stored_event_time, l.event_timestamp_parsed AS latest_event_time
FROM merge_latest
LEFT JOIN stored_rows s USING (shipment_id)
LEFT JOIN latest_per_shipment l USING (shipment_id)
ANTI JOIN (SELECT * FROM stored_rows INTERSECT SELECT * FROM latest_per_shipment) USING (shipment_id)
