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
)
SELECT count(*) FILTER (WHERE distance_km IS NOT NULL AND tip_amount IS NOT NULL) AS pairs_amount,
       CASE WHEN var_samp(CASE WHEN tip_amount IS NOT NULL THEN distance_km END) > 0
             AND var_samp(CASE WHEN distance_km IS NOT NULL THEN tip_amount END) > 0
            THEN corr(distance_km, tip_amount) END AS corr_tip_amount,
       count(*) FILTER (WHERE distance_km IS NOT NULL AND tip_percentage IS NOT NULL) AS pairs_percentage,
       CASE WHEN var_samp(CASE WHEN tip_percentage IS NOT NULL THEN distance_km END) > 0
             AND var_samp(CASE WHEN distance_km IS NOT NULL THEN tip_percentage END) > 0
            THEN corr(distance_km, tip_percentage) END AS corr_tip_percentage
FROM fact
