-- uses: account_versions
SELECT * EXCLUDE (account_sk, first_run, last_run) FROM account_versions
