-- uses: directed_movies
SELECT name, count(*) AS movies, min(released) AS first_release, max(released) AS last_release,
       avg(gap) AS mean_gap_days,
       first(month(released) ORDER BY in_month DESC, month(released))::INT AS top_month
FROM (
    SELECT *, released - lag(released) OVER (PARTITION BY name ORDER BY released) AS gap,
           count(*) OVER (PARTITION BY name, month(released)) AS in_month
    FROM directed_movies
)
GROUP BY name
