WITH
posted AS (FROM src_transactions WHERE transaction_status = 'COMPLETED'),
lines(account_id, transaction_id, transaction_date, side, signed_amount) AS (
    SELECT account_id, transaction_id, transaction_date, 'credit', amount
    FROM posted WHERE transaction_type = 'DEPOSIT'
    UNION ALL
    SELECT account_id, transaction_id, transaction_date, 'debit', -amount
    FROM posted WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER')
    UNION ALL
    SELECT related_account_id, transaction_id, transaction_date, 'credit', amount
    FROM posted WHERE transaction_type = 'TRANSFER'
)
SELECT
    account_id, row_number() OVER in_order AS line_number,
    transaction_id, transaction_date, side, signed_amount,
    (
        balance - coalesce(
            sum(signed_amount) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0
        )
    )::DECIMAL(28, 2) AS running_balance
FROM lines JOIN src_accounts USING (account_id)
WINDOW in_order AS (
    PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id, side DESC
)
