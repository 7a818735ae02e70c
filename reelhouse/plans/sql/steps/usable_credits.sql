-- uses: all_credits
FROM all_credits
WHERE trim(name, ' ') <> '' AND movie_id IN (SELECT id FROM movies)
