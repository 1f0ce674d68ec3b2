-- uses: merged_facts
SELECT * EXCLUDE (run) FROM merged_facts WHERE run = 3
