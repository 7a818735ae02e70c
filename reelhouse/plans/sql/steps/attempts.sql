-- uses: typed_movies, new_ids
-- Each base and variant with the id it is saved under, and what comes of that.
SELECT *, count(*) FILTER (refusal IS NULL) OVER w AS stored_by_now,
       CASE WHEN refusal IS NOT NULL THEN 'refused'
            WHEN stored_by_now > 1 THEN 'key_clash' ELSE 'inserted' END AS outcome
FROM (
    SELECT *, id AS movie_id FROM typed_movies
    SEMI JOIN (FROM verdicts WHERE verdict = 'base') USING (run_id, page, pos)
    UNION ALL
    SELECT run_id, page, pos, id, left(coalesce(title, ''), 255), release_date, popularity,
           vote_average, vote_count, refusal, new_id
    FROM feed_entries JOIN new_ids USING (run_id, page, pos, id)
    WHERE NOT reserved
) JOIN verdicts USING (run_id, page, pos, id)
WINDOW w AS (PARTITION BY run_id, movie_id ORDER BY turn)
