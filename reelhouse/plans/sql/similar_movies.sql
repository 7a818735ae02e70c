-- uses: movie_overlaps
SELECT id_a AS id,
       row_number() OVER (PARTITION BY id_a ORDER BY similarity DESC, id_b)::INT AS place,
       id_b AS similar_id, shared_people, similarity
FROM movie_overlaps
WHERE shared_people >= 3
QUALIFY place <= 5
