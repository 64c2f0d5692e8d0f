WITH d AS (
    SELECT source_file, abs(CAST(round(total_amount * 100.0) AS BIGINT) - (coalesce(CAST(round(fare_amount * 100.0) AS BIGINT), 0) + coalesce(CAST(round(extra * 100.0) AS BIGINT), 0) + coalesce(CAST(round(mta_tax * 100.0) AS BIGINT), 0) + coalesce(CAST(round(tip_amount * 100.0) AS BIGINT), 0) + coalesce(CAST(round(tolls_amount * 100.0) AS BIGINT), 0) + coalesce(CAST(round(improvement_surcharge * 100.0) AS BIGINT), 0) + coalesce(CAST(round(congestion_surcharge * 100.0) AS BIGINT), 0) + coalesce(CAST(round(airport_fee * 100.0) AS BIGINT), 0))) AS diff
    FROM yellow_trips
)
SELECT source_file, count(*) AS rows, count(diff) AS with_total,
       count(*) FILTER (WHERE diff = 0) AS exact,
       count(*) FILTER (WHERE diff = 1) AS off_by_one_cent,
       count(*) FILTER (WHERE diff > 1) AS larger_mismatch,
       max(diff) AS max_diff_cents
FROM d GROUP BY source_file
