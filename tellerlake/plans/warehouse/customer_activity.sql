-- uses: activity_totals
SELECT * EXCLUDE (by_account, account_id, avg_transaction) FROM activity_totals WHERE NOT by_account
