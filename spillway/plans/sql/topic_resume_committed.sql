-- Resume group 'event-loader' from its latest usable commit, else from the earliest offset.
WITH bounds AS (
    SELECT "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM topic_event_store GROUP BY 1
), ranked AS (
    SELECT "partition", "offset",
           row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM group_offsets WHERE group_id = 'event-loader' AND topic = 'event_store'
), starts AS (
    SELECT b."partition",
           CASE WHEN r."offset" BETWEEN b.lo AND b.hi THEN r."offset" ELSE b.lo END AS start
    FROM bounds b LEFT JOIN ranked r ON r."partition" = b."partition" AND r.rn = 1
)
SELECT t.key, t.value, t.topic, t."partition", t."offset", t."timestamp", t."timestampType"
FROM topic_event_store t JOIN starts s ON t."partition" = s."partition"
WHERE t."offset" >= s.start
