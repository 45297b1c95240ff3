-- One sentence per person; NULL prints as ''.
SELECT person_id,
       'The Person ' || coalesce(name, '') || ' is adult (job ' || coalesce(job, '') || ')' AS line
FROM people_outbox
