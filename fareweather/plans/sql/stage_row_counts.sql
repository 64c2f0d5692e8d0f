WITH derived AS (
    SELECT
        t.*,
        (epoch(date_trunc('second', t.tpep_dropoff_datetime))
            - epoch(date_trunc('second', t.tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes,
        t.trip_distance / 0.621371 AS distance_km,
        CASE WHEN t.fare_amount > 0 THEN (t.tip_amount / t.fare_amount) * 100.0 ELSE 0.0 END AS tip_percentage_
    FROM yellow_trips t
),
fact AS (
    SELECT
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        trip_duration_minutes,
        distance_km,
        CASE WHEN distance_km <= 2 THEN '0-2 km' WHEN distance_km <= 5 THEN '2-5 km' ELSE '>5 km' END AS distance_bucket,
        fare_amount,
        tip_amount,
        tip_percentage_ AS tip_percentage,
        CASE payment_type
            WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
        END AS payment_type,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
        CAST(passenger_count AS INTEGER) AS passenger_count,
        CAST(PULocationID AS INTEGER) AS pickup_location_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_location_id
    FROM derived
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_duration_minutes > 0 AND trip_duration_minutes < 300
      AND distance_km > 0 AND distance_km < 100
      AND fare_amount >= 0 AND fare_amount < 500
),
c AS (
    SELECT 'trips_raw' AS stage, (SELECT count(*) FROM yellow_trips) AS rows, 'trips' AS load
    UNION ALL SELECT 'trips_with_times', (SELECT count(*) FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL), 'trips'
    UNION ALL SELECT 'trips_valid', (SELECT count(*) FROM fact), 'trips'
    UNION ALL SELECT 'weather_raw', (SELECT count(*) FROM weather_docs), 'weather'
    UNION ALL SELECT 'weather_with_dt', (SELECT count(dt) FROM weather_docs), 'weather'
    UNION ALL SELECT 'weather_dedup', (SELECT count(DISTINCT dt) FROM weather_docs), 'weather'
)
SELECT stage, rows::BIGINT AS rows,
       CASE WHEN first_value(rows) OVER (PARTITION BY load ORDER BY CASE WHEN stage LIKE '%_raw' THEN 0 ELSE 1 END) = 0 THEN NULL
            ELSE rows / first_value(rows) OVER (PARTITION BY load ORDER BY CASE WHEN stage LIKE '%_raw' THEN 0 ELSE 1 END)::DOUBLE END AS retained_share
FROM c
