SELECT partition_id, broker_time::DATE AS broker_day, count(*) AS messages,
    count(*) - count(delay) AS untimed, count(*) FILTER (delay > 60) AS late,
    count(*) FILTER (delay < 0) AS early, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS delay FROM messages)
GROUP BY ALL
