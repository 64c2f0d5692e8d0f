WITH copies AS (
    SELECT source_file, count(*) AS n
    FROM yellow_trips
    GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file
)
SELECT source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE n > 1) AS repeat_groups
FROM copies GROUP BY source_file
