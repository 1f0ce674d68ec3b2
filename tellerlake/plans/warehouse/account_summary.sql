-- uses: account_marts
SELECT * EXCLUDE (build, run) FROM account_marts WHERE build = 'full'
