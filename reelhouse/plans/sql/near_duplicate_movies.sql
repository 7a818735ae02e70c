-- uses: movie_overlaps
SELECT id_a, id_b, shared_people, similarity
FROM movie_overlaps
WHERE id_a < id_b AND size_a >= 5 AND size_b >= 5 AND similarity >= 0.8
