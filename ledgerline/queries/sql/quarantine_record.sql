-- uses: offered_failures
SELECT * EXCLUDE (arrival)
FROM offered_failures
QUALIFY arrival = max(arrival) OVER (PARTITION BY quarantine_id)
