WITH derived AS (
    SELECT
        t.*,
        (epoch(date_trunc('second', t.tpep_dropoff_datetime))
            - epoch(date_trunc('second', t.tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes,
        t.trip_distance / 0.621371 AS distance_km,
        CASE WHEN t.fare_amount > 0 THEN (t.tip_amount / t.fare_amount) * 100.0 ELSE 0.0 END AS tip_percentage_
    FROM yellow_trips t
),
reasons AS (
    SELECT CASE
        WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
        WHEN NOT coalesce(trip_duration_minutes > 0 AND trip_duration_minutes < 300, false) THEN 'duration_out_of_range'
        WHEN NOT coalesce(distance_km > 0 AND distance_km < 100, false) THEN 'distance_out_of_range'
        WHEN NOT coalesce(fare_amount >= 0 AND fare_amount < 500, false) THEN 'fare_out_of_range'
        ELSE 'valid' END AS reason
    FROM derived
)
SELECT reason, count(*) AS trips, count(*) / (SELECT count(*) FROM yellow_trips)::DOUBLE AS share
FROM reasons GROUP BY reason
