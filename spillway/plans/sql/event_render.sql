-- The consumer's line per event: node_id left out, created_at as Protobuf text
-- ('seconds: S\nnanos: N\n', zero parts omitted, '' when NULL).
WITH t AS (
    SELECT *,
           epoch_us(created_at) AS us,
           ((epoch_us(created_at) % 1000000) + 1000000) % 1000000 AS rem
    FROM event_outbox
), parts AS (
    SELECT *, (us - rem) // 1000000 AS secs, rem * 1000 AS nanos FROM t
)
SELECT outbox_id,
       'Received: Event Store ID=' || coalesce(event_store_id, '') ||
       ', Event Name=' || coalesce(event_name, '') ||
       ', Item Number=' || coalesce(item_number, '') ||
       ', Item Type=' || coalesce(item_type, '') ||
       ', User ID=' || CAST(coalesce(user_id, 0) AS VARCHAR) ||
       ', User Login=' || coalesce(user_login, '') ||
       ', Node Code=' || coalesce(node_code, '') ||
       ', Created At=' ||
       CASE WHEN created_at IS NULL THEN '' ELSE
           (CASE WHEN secs <> 0 THEN 'seconds: ' || CAST(secs AS VARCHAR) || chr(10) ELSE '' END) ||
           (CASE WHEN nanos <> 0 THEN 'nanos: ' || CAST(nanos AS VARCHAR) || chr(10) ELSE '' END)
       END AS line
FROM parts
