-- uses: page_documents
-- Every element of every page's results, typed, with the reason to refuse it if there is one.
SELECT *, CASE WHEN NOT is_object THEN 'not_object'
               WHEN id IS NULL THEN 'bad_id'
               WHEN length(release_date) > 50 THEN 'long_date'
               WHEN (entry ->> 'popularity') IS NOT NULL AND popularity IS NULL
                 OR (entry ->> 'vote_average') IS NOT NULL AND vote_average IS NULL
                 OR (entry ->> 'vote_count') IS NOT NULL AND vote_count IS NULL THEN 'bad_measure'
          END AS refusal
FROM (
    SELECT *, coalesce(json_type(entry) = 'OBJECT', false) AS is_object,
           CASE WHEN is_object AND NOT json_exists(entry, 'id') THEN 0
                WHEN (entry ->> 'id') SIMILAR TO '-?[0-9]+([.]0+)?'
                THEN try_cast(entry ->> 'id' AS BIGINT) END AS id,
           entry ->> 'title' AS title,
           entry ->> 'release_date' AS release_date,
           CASE WHEN isfinite(try_cast(entry ->> 'popularity' AS DOUBLE))
                THEN (entry ->> 'popularity')::DOUBLE END AS popularity,
           CASE WHEN isfinite(try_cast(entry ->> 'vote_average' AS DOUBLE))
                THEN (entry ->> 'vote_average')::DOUBLE END AS vote_average,
           CASE WHEN (entry ->> 'vote_count') SIMILAR TO '-?[0-9]+([.]0+)?'
                THEN try_cast(entry ->> 'vote_count' AS BIGINT) END AS vote_count
    FROM (
        SELECT run_id, page, fetched_at, (generate_subscripts(results, 1) - 1)::INT AS pos,
               unnest(results) AS entry
        FROM (SELECT *, json_extract(doc, '$.results[*]') AS results FROM page_documents)
    )
)
