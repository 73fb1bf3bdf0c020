-- uses: daily_volumes
WITH days AS (
    SELECT DISTINCT carrier_id, DATE '2024-01-22' + unnest([0, 1, 2, 3, 4, 5, 6]) AS forecast_date
    FROM daily_volumes
    WHERE day < DATE '2024-01-22')
SELECT d.carrier_id, forecast_date, coalesce(volume, 0) AS actual_count
FROM days d LEFT JOIN daily_volumes v ON d.carrier_id = v.carrier_id AND forecast_date = day
