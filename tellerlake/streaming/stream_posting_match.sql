-- uses: transaction_events, account_events
SELECT
    t.transaction_id, t.account_id, t.committed_at,
    count(DISTINCT a.source_lsn) AS balance_updates, count(a.source_lsn) > 0 AS matched
FROM transaction_events t
LEFT JOIN (
    SELECT account_id, committed_at, source_lsn FROM account_events WHERE cdc_operation = 'u'
) a
    ON a.account_id = t.account_id
    AND a.committed_at
        BETWEEN t.committed_at - INTERVAL 1 SECOND AND t.committed_at + INTERVAL 1 SECOND
WHERE t.cdc_operation = 'c' AND t.transaction_status = 'COMPLETED'
    AND t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL AND t.committed_at IS NOT NULL
GROUP BY ALL
