-- uses: counted_movies, movie_facts, usable_credits
SELECT m.id, m.title, year(released)::INT AS release_year, m.popularity, vote_average,
       string_agg(DISTINCT name, '; ' ORDER BY name) FILTER (job = 'Director') AS directors,
       first(name ORDER BY cast_order NULLS LAST, c.id) FILTER (side = 'cast') AS lead_actor,
       cast_rows, crew_rows
FROM counted_movies m JOIN movie_facts f ON f.movie_id = m.id
LEFT JOIN usable_credits c ON c.movie_id = m.id
GROUP BY ALL
