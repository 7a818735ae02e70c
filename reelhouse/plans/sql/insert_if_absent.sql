-- uses: accepted_records
SELECT *, NULL::BIGINT AS arrival_id FROM movies
UNION ALL BY NAME
SELECT * EXCLUDE (seen_at) FROM accepted_records ANTI JOIN movies USING (id)
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY id)
