WITH d AS (
    SELECT dt, dt >= 1640995200 AND dt < 1704067200 AS inr, (dt - 1640995200) // 3600 AS h
    FROM weather_docs WHERE dt IS NOT NULL
),
hours AS (SELECT h, count(*) AS n FROM d WHERE inr GROUP BY h)
SELECT 17520::BIGINT AS expected_hours,
       (SELECT count(*) FROM hours)::BIGINT AS present_hours,
       (17520 - (SELECT count(*) FROM hours))::BIGINT AS missing_hours,
       (SELECT count(*) FROM hours WHERE n >= 2)::BIGINT AS repeated_hours,
       (SELECT count(*) FROM d WHERE inr)::BIGINT AS docs_in_range,
       (SELECT count(*) FROM d WHERE NOT inr)::BIGINT AS docs_out_of_range,
       (SELECT count(*) FROM hours) <> 17520 AS mismatch
