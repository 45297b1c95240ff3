-- The consumer's line per person; NULL prints as ''.
SELECT person_id,
       'Received: Name=' || coalesce(name, '') ||
       ', Timestamp=' || coalesce("timestamp", '') ||
       ', Country=' || coalesce(country, '') ||
       ', Job=' || coalesce(job, '') ||
       ', Image=' || coalesce(image, '') AS line
FROM people_outbox
