-- uses: newest_records
SELECT n.id, n.title, n.release_date, n.popularity, n.vote_average, n.vote_count,
       CASE WHEN m.id IS NULL THEN 'inserted'
            WHEN (n.title, n.release_date, n.popularity, n.vote_average, n.vote_count)
                 IS DISTINCT FROM
                 (m.title, m.release_date, m.popularity, m.vote_average, m.vote_count)
            THEN 'updated' ELSE 'unchanged' END AS action, seen_at
FROM newest_records n LEFT JOIN movies m ON m.id = n.id
UNION ALL
SELECT *, 'unchanged', NULL FROM movies ANTI JOIN newest_records USING (id)
