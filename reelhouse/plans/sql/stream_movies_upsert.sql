-- uses: newest_records
SELECT id, title, release_date, popularity, vote_average, vote_count, arrival_id, records
FROM newest_records
UNION ALL
SELECT *, NULL, 0 FROM movies ANTI JOIN newest_records USING (id)
