-- uses: failed_requests
SELECT * EXCLUDE (id) FROM failed_requests
