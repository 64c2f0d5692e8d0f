WITH parsed AS (
    SELECT l.*,
           CASE WHEN json_valid(l.body) AND json_type(l.body) = 'OBJECT' THEN l.body END AS j
    FROM weather_landing l
),
fields AS (
    SELECT p.*,
        coalesce(
            make_timestamp(TRY_CAST(json_extract_string(j, '$.dt') AS BIGINT) * 1000000),
            TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP)) AS ts,
        CASE WHEN json_extract(j, '$.main.temp') IS NOT NULL THEN TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE)
             WHEN json_extract(j, '$.temp') IS NOT NULL THEN TRY_CAST(json_extract_string(j, '$.temp') AS DOUBLE)
             WHEN json_extract(j, '$.temperature') IS NOT NULL THEN TRY_CAST(json_extract_string(j, '$.temperature') AS DOUBLE)
             ELSE 0.0 END AS temperature,
        CASE WHEN json_extract(j, '$.main.humidity') IS NOT NULL THEN TRY_CAST(json_extract_string(j, '$.main.humidity') AS INTEGER)
             WHEN json_extract(j, '$.humidity') IS NOT NULL THEN TRY_CAST(json_extract_string(j, '$.humidity') AS INTEGER)
             ELSE 0 END AS humidity,
        CASE WHEN json_extract(j, '$.wind.speed') IS NOT NULL THEN TRY_CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE)
             WHEN json_extract(j, '$.wind_speed') IS NOT NULL THEN TRY_CAST(json_extract_string(j, '$.wind_speed') AS DOUBLE)
             ELSE 0.0 END AS wind_speed,
        CASE WHEN json_extract(j, '$.weather') IS NOT NULL THEN
                  CASE WHEN json_type(j, '$.weather') = 'ARRAY' THEN json_extract_string(j, '$.weather[0].main')
                       ELSE json_extract_string(j, '$.weather.main') END
             WHEN json_extract(j, '$.weather_main') IS NOT NULL THEN json_extract_string(j, '$.weather_main')
             WHEN json_extract(j, '$.weather_condition') IS NOT NULL THEN json_extract_string(j, '$.weather_condition')
             ELSE 'Unknown' END AS weather_condition,
        CASE WHEN json_extract(j, '$.weather') IS NOT NULL THEN
                  CASE WHEN json_type(j, '$.weather') = 'ARRAY' THEN json_extract_string(j, '$.weather[0].description')
                       ELSE json_extract_string(j, '$.weather.description') END
             WHEN json_extract(j, '$.weather_description') IS NOT NULL THEN json_extract_string(j, '$.weather_description')
             ELSE 'Unknown' END AS weather_description,
        TRY_CAST(json_extract_string(j, '$.simulated') AS BOOLEAN) AS simulated,
        json_extract_string(j, '$.weather_category') AS supplied
    FROM parsed p
),
good AS (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY landed_at, object_key, body) AS rn
    FROM fields WHERE j IS NOT NULL AND ts IS NOT NULL
),
drift AS (
    SELECT ts AS "timestamp", temperature, humidity, wind_speed, weather_condition, weather_description,
           CASE WHEN simulated AND supplied IS NOT NULL THEN supplied
                WHEN weather_condition = 'Clear' THEN 'Clear'
                WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
                WHEN weather_condition = 'Snow' THEN 'Snowy'
                ELSE 'Other' END AS weather_category,
           CAST(hour(ts) AS INTEGER) AS hour_of_day, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week
    FROM good WHERE rn = 1
)
SELECT object_key, landed_at, run_id, body FROM fields WHERE j IS NULL OR ts IS NULL
