-- The silver awards of all usable responses.
WITH responses AS ${usable_responses}
SELECT * FROM ${landed_awards}
