-- Distinct offsets each group has yet to read, per partition of every topic it commits for.
WITH logs AS (
    SELECT topic, "partition", "offset" FROM topic_event_store
    UNION ALL SELECT topic, "partition", "offset" FROM topic_processed_data
    UNION ALL SELECT topic, "partition", "offset" FROM topic_people_protobuf
), bounds AS (
    SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM logs GROUP BY 1, 2
), ranked AS (
    SELECT group_id, topic, "partition", "offset",
           row_number() OVER (PARTITION BY group_id, topic, "partition"
                              ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM group_offsets
), pairs AS (
    SELECT DISTINCT group_id, topic FROM group_offsets
), resume AS (
    SELECT p.group_id, b.topic, b."partition", b.hi AS log_end,
           CASE WHEN r."offset" BETWEEN b.lo AND b.hi THEN r."offset" ELSE b.lo END AS resume
    FROM pairs p
    JOIN bounds b ON b.topic = p.topic
    LEFT JOIN ranked r ON r.group_id = p.group_id AND r.topic = b.topic
                      AND r."partition" = b."partition" AND r.rn = 1
), offs AS (
    SELECT DISTINCT topic, "partition", "offset" FROM logs
)
SELECT s.group_id, s.topic, s."partition", s.resume, s.log_end,
       (SELECT count(*) FROM offs o
         WHERE o.topic = s.topic AND o."partition" = s."partition" AND o."offset" >= s.resume) AS lag
FROM resume s
