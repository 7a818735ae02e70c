-- uses: all_credits
SELECT name, first(name) OVER (PARTITION BY folded ORDER BY credits DESC, name) AS preferred_name,
       credits, count(*) OVER (PARTITION BY folded) AS spellings
FROM (
    SELECT name, count(*) AS credits,
           trim(regexp_replace(lower(strip_accents(name)), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')
               AS folded
    FROM all_credits
    GROUP BY name
)
WHERE folded <> ''
QUALIFY spellings > 1
