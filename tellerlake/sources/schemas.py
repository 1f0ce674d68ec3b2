"""Explicit schemas. Nothing is inferred, so all-null columns and empty folders read correctly."""

BROKER_MESSAGE_SCHEMA = """
    kafka_topic string, kafka_partition int, kafka_offset bigint,
    kafka_key binary, kafka_value binary, kafka_timestamp timestamp_ntz
"""

LANDED_MESSAGE_SCHEMA = """
    ingestion_timestamp string, kafka_topic string, kafka_partition bigint, kafka_offset bigint,
    kafka_key string, kafka_timestamp string, payload string
"""

LANDING_FILE_SCHEMA = (
    f"year bigint, month bigint, day bigint, hour bigint, {LANDED_MESSAGE_SCHEMA}"
)

LANDING_RECORD_SCHEMA = f"{LANDED_MESSAGE_SCHEMA}, object_key string"

BRONZE_SCHEMA = """
    ingestion_timestamp timestamp_ntz, kafka_topic string, kafka_partition bigint,
    kafka_offset bigint, kafka_key string, kafka_timestamp timestamp_ntz, payload string,
    source_file string, loaded_at timestamp_ntz
"""

LOAD_AUDIT_SCHEMA = """
    table_name string, file_name string, source_path string, rows_loaded bigint, status string,
    error_message string, started_at timestamp_ntz, completed_at timestamp_ntz,
    duration_seconds double
"""

# Input tables in a data directory, each stored as <name>.parquet.
INPUT_SCHEMAS = {
    "src_customers": """
        customer_id bigint, first_name string, last_name string, email string, phone string,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "src_accounts": """
        account_id bigint, customer_id bigint, account_type string, balance decimal(18,2),
        currency string, account_status string, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "src_transactions": """
        transaction_id string, account_id bigint, transaction_type string, amount decimal(18,2),
        related_account_id bigint, transaction_status string, transaction_date timestamp_ntz
    """,
    "fraud_reviews": "transaction_id string, is_fraud boolean, reviewed_at timestamp_ntz",
    "broker_messages": BROKER_MESSAGE_SCHEMA,
    "landing_objects": "object_key string, size_bytes bigint, last_modified timestamp_ntz",
    "landing_records": LANDING_RECORD_SCHEMA,
    "load_audit": LOAD_AUDIT_SCHEMA,
    "bronze_customers": BRONZE_SCHEMA,
    "bronze_accounts": BRONZE_SCHEMA,
    "bronze_transactions": BRONZE_SCHEMA,
}
