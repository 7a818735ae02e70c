-- uses: movie_facts
SELECT year(released)::INT AS release_year,
       row_number() OVER (w ORDER BY popularity DESC, movie_id)::INT AS place, movie_id AS id,
       title, popularity, popularity / nullif(sum(popularity) OVER w, 0) AS share
FROM movie_facts
WHERE released IS NOT NULL AND popularity IS NOT NULL
WINDOW w AS (PARTITION BY year(released))
QUALIFY place <= 10
