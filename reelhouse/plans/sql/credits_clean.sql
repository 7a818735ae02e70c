-- uses: usable_credits
SELECT side, min(id) AS id, movie_id, trim(name, ' ') AS name, cast_id,
       nullif(trim(character_name, ' '), '') AS character_name, cast_order,
       nullif(trim(department, ' '), '') AS department, nullif(trim(job, ' '), '') AS job,
       count(*) AS copies
FROM usable_credits
GROUP BY ALL
