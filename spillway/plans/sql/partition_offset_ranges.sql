-- Per topic partition: offset range, distinct offsets, repeated rows, unused offsets, time range.
WITH logs AS (
    SELECT topic, "partition", "offset", "timestamp" FROM topic_event_store
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM topic_processed_data
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM topic_people_protobuf
), agg AS (
    SELECT topic, "partition",
           min("offset") AS earliest,
           max("offset") + 1 AS log_end,
           count(DISTINCT "offset") AS messages,
           count(*) - count(DISTINCT "offset") AS repeated_rows,
           min("timestamp") AS first_time,
           max("timestamp") AS last_time
    FROM logs GROUP BY topic, "partition"
)
SELECT topic, "partition", earliest, log_end, messages, repeated_rows,
       log_end - earliest - messages AS skipped, first_time, last_time
FROM agg
