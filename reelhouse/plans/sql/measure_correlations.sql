-- uses: counted_movies, movie_facts
WITH readings AS (
    UNPIVOT (
        SELECT id, cast_rows::DOUBLE AS cast_rows, crew_rows::DOUBLE AS crew_rows, f.popularity,
               rating AS vote_average, votes::DOUBLE AS vote_count
        FROM counted_movies JOIN movie_facts f ON movie_id = id
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME measure VALUE value
), paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM readings a JOIN readings b ON a.id = b.id AND a.measure < b.measure
    WINDOW by_x AS (PARTITION BY a.measure, b.measure ORDER BY a.value),
           by_y AS (PARTITION BY a.measure, b.measure ORDER BY b.value)
), measures(name) AS (
    VALUES ('cast_rows'), ('crew_rows'), ('popularity'), ('vote_average'), ('vote_count')
)
SELECT a.name AS measure_a, b.name AS measure_b, count(x) AS movies,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM measures a JOIN measures b ON a.name < b.name
LEFT JOIN paired p ON p.measure_a = a.name AND p.measure_b = b.name
GROUP BY a.name, b.name
