-- uses: account_states
SELECT * EXCLUDE (run) FROM account_states WHERE run = 3
