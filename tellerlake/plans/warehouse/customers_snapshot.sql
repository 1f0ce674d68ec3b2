-- uses: customer_versions
SELECT * EXCLUDE (first_run, last_run) FROM customer_versions
