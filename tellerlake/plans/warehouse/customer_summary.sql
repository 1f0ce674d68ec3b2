-- uses: customer_marts
SELECT * EXCLUDE (build, run) FROM customer_marts WHERE build = 'full'
