-- uses: accepted_records
SELECT *, count(*) OVER (PARTITION BY id) AS records
FROM accepted_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at DESC, arrival_id DESC) = 1
