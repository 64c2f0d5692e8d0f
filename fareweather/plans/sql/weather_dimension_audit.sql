WITH per_ts AS (
    SELECT "timestamp", count(*) AS n FROM loaded_weather WHERE "timestamp" IS NOT NULL GROUP BY "timestamp"
)
SELECT (SELECT count(*) FROM loaded_weather)::BIGINT AS rows,
       (SELECT count(*) FROM per_ts)::BIGINT AS distinct_timestamps,
       (SELECT count(*) FROM per_ts WHERE n >= 2)::BIGINT AS repeated_timestamps,
       ((SELECT count("timestamp") FROM loaded_weather) - (SELECT count(*) FROM per_ts))::BIGINT AS extra_rows,
       (SELECT count(*) FROM loaded_weather WHERE weather_condition = 'Unknown' AND temperature = 0)::BIGINT AS default_rows,
       (SELECT count(*) FROM loaded_weather WHERE temperature IS NULL)::BIGINT AS null_temperature_rows,
       (SELECT count(*) FROM loaded_weather
         WHERE weather_category IS NULL OR weather_category NOT IN ('Clear', 'Rainy', 'Snowy', 'Other'))::BIGINT AS nonstandard_category_rows,
       (SELECT count(*) FROM loaded_weather
         WHERE hour_of_day IS NULL OR day_of_week IS NULL
            OR hour_of_day <> hour("timestamp") OR day_of_week <> dayofweek("timestamp") + 1)::BIGINT AS slot_mismatch_rows
