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
dedup AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY landed_at, run_id, source_file) AS rn
    FROM weather_docs d
    WHERE dt IS NOT NULL
),
obs AS (
    SELECT make_timestamp(dt * 1000000) AS ts,
           d.main.temp AS temperature,
           d.main.humidity AS humidity,
           d.wind.speed AS wind_speed,
           d.weather[1].main AS weather_condition,
           d.weather[1].description AS weather_description,
           d.simulated, d.weather_category AS supplied
    FROM dedup d
    WHERE rn = 1
),
dim AS (
SELECT ts AS "timestamp", temperature, CAST(humidity AS INTEGER) AS humidity, wind_speed,
       weather_condition, weather_description,
       CASE WHEN simulated AND supplied IS NOT NULL THEN supplied
                WHEN weather_condition = 'Clear' THEN 'Clear'
                WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
                WHEN weather_condition = 'Snow' THEN 'Snowy'
                ELSE 'Other' END AS weather_category,
       CAST(hour(ts) AS INTEGER) AS hour_of_day, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week
FROM obs
),
obs_trips AS (
    SELECT f.*, w.temperature, w.humidity, w.wind_speed, w.weather_condition, w.weather_category
    FROM fact f LEFT JOIN dim w ON date_trunc('hour', f.pickup_datetime) = w."timestamp"
)
SELECT coalesce(weather_category, 'Unknown') AS weather_category, count(*) AS trips,
       avg(distance_km) AS avg_distance_km, avg(trip_duration_minutes) AS avg_duration, avg(fare_amount) AS avg_fare_amount
FROM obs_trips GROUP BY 1
