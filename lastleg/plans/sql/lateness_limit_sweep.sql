-- uses: events_behind
SELECT limit_minutes, (SELECT count(*) FROM events_behind) AS event_count, count(behind) AS late_count,
    count(*) FILTER (status = 'DELIVERED') AS late_delivered_count,
    late_count / (SELECT nullif(count(*), 0) FROM events_behind) AS late_share
FROM (SELECT unnest([5, 30, 120, 360, 1440, 4320, 10080]) AS limit_minutes)
LEFT JOIN events_behind ON behind > limit_minutes * 60e6
GROUP BY limit_minutes
