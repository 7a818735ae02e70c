-- uses: usable_credits, movie_facts
SELECT DISTINCT name, movie_id, released, rating
FROM usable_credits JOIN movie_facts USING (movie_id)
WHERE job = 'Director' AND released IS NOT NULL
