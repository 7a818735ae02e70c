SELECT coalesce(department, '') AS department, coalesce(job, '') AS job, count(*) AS credits,
       count(DISTINCT name) FILTER (trim(name, ' ') <> '') AS people,
       count(DISTINCT movie_id) AS movies
FROM movie_crew
GROUP BY ALL
