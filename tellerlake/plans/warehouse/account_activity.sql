-- uses: activity_totals
SELECT * EXCLUDE (by_account, customer_id) FROM activity_totals WHERE by_account
