-- uses: links
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM links)
SELECT a.movie_id AS id_a, b.movie_id AS id_b, a.size AS size_a, b.size AS size_b,
       count(*) AS shared_people, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.name = b.name AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
