-- uses: fraud_marts
SELECT * EXCLUDE (build, run) FROM fraud_marts WHERE build = 'full'
