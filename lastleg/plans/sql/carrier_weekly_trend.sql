-- uses: carrier_performance
SELECT week, carrier_id, service_level, delivered_count / total_completed AS success_share,
    sum(delivered_count) OVER last_week / sum(total_completed) OVER last_week AS previous_share,
    sum(delivered_count) OVER four_weeks / sum(total_completed) OVER four_weeks AS four_week_share,
    (rank() OVER (PARTITION BY week, service_level ORDER BY success_share DESC))::INTEGER AS carrier_rank
FROM carrier_performance
WINDOW weeks AS (PARTITION BY carrier_id, service_level ORDER BY week),
    last_week AS (weeks RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING),
    four_weeks AS (weeks RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW)
