SELECT source, time_bucket(INTERVAL 5 MINUTES, fetched_at) AS window_start, count(*) AS requests,
       count(*) - count(status) AS exceptions, count(*) FILTER (status <> 200) AS bad_statuses,
       count(*) FILTER (status = 429) AS rate_limited,
       (exceptions + bad_statuses) / requests AS failure_rate
FROM (
    SELECT DISTINCT 'page' AS source, * FROM page_responses
    UNION ALL BY NAME
    SELECT DISTINCT 'credits' AS source, * FROM credit_responses
)
GROUP BY source, window_start
