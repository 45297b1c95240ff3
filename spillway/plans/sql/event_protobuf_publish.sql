-- The proto3 EventStore message of each outbox row, fields in number order:
-- strings as tag, length varint and UTF-8 bytes; user_id and node_id as
-- varints (a negative value as ten-byte two's complement); created_at as a
-- nested message of whole seconds (rounded down) and remaining nanoseconds,
-- each left out when zero, written whenever created_at is not NULL. NULL, ''
-- and 0 are not written.
WITH strings AS (
    SELECT outbox_id, n, tag, encode(s) AS b
    FROM event_outbox,
         (VALUES (1, '0a'), (2, '12'), (3, '1a'), (4, '22'), (6, '32'), (8, '42')) AS t(n, tag),
         LATERAL (SELECT CASE n WHEN 1 THEN event_store_id WHEN 2 THEN event_name WHEN 3 THEN item_number
                                WHEN 4 THEN item_type WHEN 6 THEN user_login ELSE node_code END AS s)
    WHERE s IS NOT NULL AND s <> ''
), ints AS (
    SELECT outbox_id, n, tag, v
    FROM event_outbox,
         (VALUES (5, '28'), (7, '38')) AS t(n, tag),
         LATERAL (SELECT CASE n WHEN 5 THEN user_id ELSE node_id END AS v)
    WHERE v IS NOT NULL AND v <> 0
), times AS (
    SELECT outbox_id,
           (epoch_us(created_at) - (((epoch_us(created_at) % 1000000) + 1000000) % 1000000)) // 1000000 AS secs,
           (((epoch_us(created_at) % 1000000) + 1000000) % 1000000) * 1000 AS nanos
    FROM event_outbox WHERE created_at IS NOT NULL
), inner_ts AS (
    SELECT outbox_id,
           CASE WHEN secs <> 0 THEN '08' || array_to_string(list_transform(range(0, (1 + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 128)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 16384)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 2097152)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 268435456)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 34359738368)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 4398046511104)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 562949953421312)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 72057594037927936)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 9223372036854775808)::INT)), lambda i: printf('%02x', (((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >> (7 * i)) & 127) + CASE WHEN i < (1 + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 128)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 16384)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 2097152)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 268435456)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 34359738368)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 4398046511104)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 562949953421312)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 72057594037927936)::INT + ((CASE WHEN secs < 0 THEN secs::HUGEINT + 18446744073709551616::HUGEINT ELSE secs::HUGEINT END) >= 9223372036854775808)::INT) - 1 THEN 128 ELSE 0 END)), '') ELSE '' END ||
           CASE WHEN nanos <> 0 THEN '10' || array_to_string(list_transform(range(0, (1 + (nanos::HUGEINT >= 128)::INT + (nanos::HUGEINT >= 16384)::INT + (nanos::HUGEINT >= 2097152)::INT + (nanos::HUGEINT >= 268435456)::INT + (nanos::HUGEINT >= 34359738368)::INT + (nanos::HUGEINT >= 4398046511104)::INT + (nanos::HUGEINT >= 562949953421312)::INT + (nanos::HUGEINT >= 72057594037927936)::INT + (nanos::HUGEINT >= 9223372036854775808)::INT)), lambda i: printf('%02x', ((nanos::HUGEINT >> (7 * i)) & 127) + CASE WHEN i < (1 + (nanos::HUGEINT >= 128)::INT + (nanos::HUGEINT >= 16384)::INT + (nanos::HUGEINT >= 2097152)::INT + (nanos::HUGEINT >= 268435456)::INT + (nanos::HUGEINT >= 34359738368)::INT + (nanos::HUGEINT >= 4398046511104)::INT + (nanos::HUGEINT >= 562949953421312)::INT + (nanos::HUGEINT >= 72057594037927936)::INT + (nanos::HUGEINT >= 9223372036854775808)::INT) - 1 THEN 128 ELSE 0 END)), '') ELSE '' END AS body
    FROM times
), parts AS (
    SELECT outbox_id, n, tag || array_to_string(list_transform(range(0, (1 + (octet_length(b)::HUGEINT >= 128)::INT + (octet_length(b)::HUGEINT >= 16384)::INT + (octet_length(b)::HUGEINT >= 2097152)::INT + (octet_length(b)::HUGEINT >= 268435456)::INT + (octet_length(b)::HUGEINT >= 34359738368)::INT + (octet_length(b)::HUGEINT >= 4398046511104)::INT + (octet_length(b)::HUGEINT >= 562949953421312)::INT + (octet_length(b)::HUGEINT >= 72057594037927936)::INT + (octet_length(b)::HUGEINT >= 9223372036854775808)::INT)), lambda i: printf('%02x', ((octet_length(b)::HUGEINT >> (7 * i)) & 127) + CASE WHEN i < (1 + (octet_length(b)::HUGEINT >= 128)::INT + (octet_length(b)::HUGEINT >= 16384)::INT + (octet_length(b)::HUGEINT >= 2097152)::INT + (octet_length(b)::HUGEINT >= 268435456)::INT + (octet_length(b)::HUGEINT >= 34359738368)::INT + (octet_length(b)::HUGEINT >= 4398046511104)::INT + (octet_length(b)::HUGEINT >= 562949953421312)::INT + (octet_length(b)::HUGEINT >= 72057594037927936)::INT + (octet_length(b)::HUGEINT >= 9223372036854775808)::INT) - 1 THEN 128 ELSE 0 END)), '') || hex(b) AS part FROM strings
    UNION ALL
    SELECT outbox_id, n, tag || array_to_string(list_transform(range(0, (1 + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 128)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 16384)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 2097152)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 268435456)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 34359738368)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 4398046511104)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 562949953421312)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 72057594037927936)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 9223372036854775808)::INT)), lambda i: printf('%02x', (((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >> (7 * i)) & 127) + CASE WHEN i < (1 + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 128)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 16384)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 2097152)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 268435456)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 34359738368)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 4398046511104)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 562949953421312)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 72057594037927936)::INT + ((CASE WHEN v < 0 THEN v::HUGEINT + 18446744073709551616::HUGEINT ELSE v::HUGEINT END) >= 9223372036854775808)::INT) - 1 THEN 128 ELSE 0 END)), '') AS part FROM ints
    UNION ALL
    SELECT outbox_id, 9 AS n, '4a' || array_to_string(list_transform(range(0, (1 + ((length(body) // 2)::HUGEINT >= 128)::INT + ((length(body) // 2)::HUGEINT >= 16384)::INT + ((length(body) // 2)::HUGEINT >= 2097152)::INT + ((length(body) // 2)::HUGEINT >= 268435456)::INT + ((length(body) // 2)::HUGEINT >= 34359738368)::INT + ((length(body) // 2)::HUGEINT >= 4398046511104)::INT + ((length(body) // 2)::HUGEINT >= 562949953421312)::INT + ((length(body) // 2)::HUGEINT >= 72057594037927936)::INT + ((length(body) // 2)::HUGEINT >= 9223372036854775808)::INT)), lambda i: printf('%02x', (((length(body) // 2)::HUGEINT >> (7 * i)) & 127) + CASE WHEN i < (1 + ((length(body) // 2)::HUGEINT >= 128)::INT + ((length(body) // 2)::HUGEINT >= 16384)::INT + ((length(body) // 2)::HUGEINT >= 2097152)::INT + ((length(body) // 2)::HUGEINT >= 268435456)::INT + ((length(body) // 2)::HUGEINT >= 34359738368)::INT + ((length(body) // 2)::HUGEINT >= 4398046511104)::INT + ((length(body) // 2)::HUGEINT >= 562949953421312)::INT + ((length(body) // 2)::HUGEINT >= 72057594037927936)::INT + ((length(body) // 2)::HUGEINT >= 9223372036854775808)::INT) - 1 THEN 128 ELSE 0 END)), '') || body AS part FROM inner_ts
), encoded AS (
    SELECT o.outbox_id, coalesce(unhex(string_agg(p.part, '' ORDER BY p.n)), ''::BLOB) AS value
    FROM event_outbox o LEFT JOIN parts p ON p.outbox_id = o.outbox_id
    GROUP BY o.outbox_id
)
SELECT outbox_id, value FROM encoded
