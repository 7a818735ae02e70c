-- uses: movie_clusters, all_credits
WITH merged AS (
    SELECT DISTINCT cluster_id, c.* EXCLUDE (id, movie_id)
    FROM all_credits c JOIN movie_clusters m ON m.id = c.movie_id
)
SELECT movies.*, cluster_size AS copies, count(*) FILTER (side = 'cast') AS cast_rows,
       count(*) FILTER (side = 'crew') AS crew_rows
FROM movies JOIN movie_clusters USING (id) LEFT JOIN merged USING (cluster_id)
WHERE id = cluster_id
GROUP BY ALL
