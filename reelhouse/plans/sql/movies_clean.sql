-- uses: movie_facts
SELECT id, nullif(trim(m.title, ' '), '') AS title,
       nullif(trim(release_date, ' '), '') AS release_date, f.popularity, rating AS vote_average,
       votes AS vote_count, released
FROM movies m JOIN movie_facts f ON movie_id = id
