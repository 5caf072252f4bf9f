-- uses: requests
answer AS (SELECT * FROM checked_requests)
