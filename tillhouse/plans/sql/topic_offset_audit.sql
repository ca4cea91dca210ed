SELECT partition_id, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    count(*) AS messages, count(*) FILTER (skipped > 0) AS gaps,
    last_offset - first_offset + 1 - count(*) AS missing, coalesce(max(skipped), 0) AS longest_gap
FROM (
    SELECT *, message_offset - 1
        - lag(message_offset) OVER (PARTITION BY partition_id ORDER BY message_offset) AS skipped
    FROM topic_messages
)
GROUP BY partition_id
