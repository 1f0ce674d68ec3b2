-- uses: customer_states
SELECT * EXCLUDE (run) FROM customer_states WHERE run = 3
