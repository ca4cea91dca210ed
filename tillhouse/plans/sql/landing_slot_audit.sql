WITH named AS (
    SELECT *, regexp_extract(
        file_path, '^(\d{4})/day(\d{3})/hour([1-9]|1\d|2[0-4])/', ['y', 'd', 'h']
    ) AS part
    FROM landing_records
), dated AS (
    SELECT *,
        make_date(try_cast(part.y AS INTEGER), 1, 1) + to_days(try_cast(part.d AS INTEGER) - 1)
            + to_hours(try_cast(part.h AS INTEGER) - 1) AS slot_start
    FROM named
    WHERE year(slot_start) = try_cast(part.y AS INTEGER)
), hours AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 1 HOUR)) AS slot_start
    FROM dated
)
SELECT slot_start,
    strftime(slot_start, '%Y/day%j/hour') || (hour(slot_start) + 1) AS slot,
    count(DISTINCT file_path) AS files,
    count(*) FILTER (record_text <> '' AND NOT starts_with(record_text, 'transaction_date,'))
        AS records,
    files = 0 AS missing
FROM hours LEFT JOIN dated USING (slot_start)
GROUP BY slot_start
