-- The proto3 People message of each outbox row: fields 1-5 in number order,
-- each written as tag byte, length varint and UTF-8 bytes; NULL and '' are
-- not written, so a row with nothing set gives empty bytes.
WITH fields AS (
    SELECT person_id, n, tag, encode(s) AS b
    FROM people_outbox,
         (VALUES (1, '0a'), (2, '12'), (3, '1a'), (4, '22'), (5, '2a')) AS t(n, tag),
         LATERAL (SELECT CASE n WHEN 1 THEN name WHEN 2 THEN "timestamp" WHEN 3 THEN country
                                WHEN 4 THEN job ELSE image END AS s)
    WHERE s IS NOT NULL AND s <> ''
), parts AS (
    SELECT person_id, n, tag || array_to_string(list_transform(range(0, (1 + (octet_length(b)::HUGEINT >= 128)::INT + (octet_length(b)::HUGEINT >= 16384)::INT + (octet_length(b)::HUGEINT >= 2097152)::INT + (octet_length(b)::HUGEINT >= 268435456)::INT + (octet_length(b)::HUGEINT >= 34359738368)::INT + (octet_length(b)::HUGEINT >= 4398046511104)::INT + (octet_length(b)::HUGEINT >= 562949953421312)::INT + (octet_length(b)::HUGEINT >= 72057594037927936)::INT + (octet_length(b)::HUGEINT >= 9223372036854775808)::INT)), lambda i: printf('%02x', ((octet_length(b)::HUGEINT >> (7 * i)) & 127) + CASE WHEN i < (1 + (octet_length(b)::HUGEINT >= 128)::INT + (octet_length(b)::HUGEINT >= 16384)::INT + (octet_length(b)::HUGEINT >= 2097152)::INT + (octet_length(b)::HUGEINT >= 268435456)::INT + (octet_length(b)::HUGEINT >= 34359738368)::INT + (octet_length(b)::HUGEINT >= 4398046511104)::INT + (octet_length(b)::HUGEINT >= 562949953421312)::INT + (octet_length(b)::HUGEINT >= 72057594037927936)::INT + (octet_length(b)::HUGEINT >= 9223372036854775808)::INT) - 1 THEN 128 ELSE 0 END)), '') || hex(b) AS part FROM fields
)
SELECT o.person_id, coalesce(unhex(string_agg(p.part, '' ORDER BY p.n)), ''::BLOB) AS value
FROM people_outbox o LEFT JOIN parts p ON p.person_id = o.person_id
GROUP BY o.person_id
