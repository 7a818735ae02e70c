-- Each movie with its real release date and its possible measures, null otherwise.
SELECT id AS movie_id, title,
       CASE WHEN trim(release_date, ' ') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
             AND trim(release_date, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(release_date, ' ') AS DATE) END AS released,
       if(popularity >= 0, popularity, NULL) AS popularity,
       if(vote_average BETWEEN 0 AND 10, vote_average, NULL) AS rating,
       if(vote_count >= 0, vote_count, NULL) AS votes
FROM movies
