-- Each group's latest commit per partition (ties: larger offset) and whether it lies in the log.
WITH logs AS (
    SELECT topic, "partition", "offset" FROM topic_event_store
    UNION ALL SELECT topic, "partition", "offset" FROM topic_processed_data
    UNION ALL SELECT topic, "partition", "offset" FROM topic_people_protobuf
), bounds AS (
    SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM logs GROUP BY 1, 2
), ranked AS (
    SELECT group_id, topic, "partition", "offset", committed_at,
           row_number() OVER (PARTITION BY group_id, topic, "partition"
                              ORDER BY committed_at DESC, "offset" DESC) AS rn,
           count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
    FROM group_offsets
)
SELECT r.group_id, r.topic, r."partition", r."offset" AS committed, r.committed_at, r.commits,
       coalesce(r."offset" BETWEEN b.lo AND b.hi, false) AS usable
FROM ranked r LEFT JOIN bounds b ON b.topic = r.topic AND b."partition" = r."partition"
WHERE r.rn = 1
