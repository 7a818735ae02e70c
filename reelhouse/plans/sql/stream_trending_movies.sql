-- uses: sightings
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, id)::INT AS place,
       id, gain, sightings
FROM (
    SELECT time_bucket(INTERVAL 6 HOURS, seen_at) - to_hours(hours_back) AS window_start, id,
           last(popularity ORDER BY seen_at, arrival_id)
               - first(popularity ORDER BY seen_at, arrival_id) AS gain,
           count(*) AS sightings
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM sightings WHERE popularity >= 0)
    GROUP BY ALL
)
WHERE gain > 0
QUALIFY place <= 10
