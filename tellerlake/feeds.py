"""Schemas of the three CDC source tables, with their topic, path and table names in each layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

SOURCE_SCHEMA = "public"
TOPIC_PREFIX = f"banking.{SOURCE_SCHEMA}."
RAW_PREFIX = "raw/"
ARCHIVE_PREFIX = "processed/"

ID = "bigint"
TEXT = "string"
MONEY = "decimal(18,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Feed:
    """A source database table and its CDC event stream.

    ``fields`` maps the table's columns to their types, primary key first.
    ``database_transaction`` names the silver column holding the source database's transaction ID.
    """

    name: str
    fields: Mapping[str, str] = field(hash=False, repr=False)
    database_transaction: str = field(default="transaction_id", repr=False)

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.name

    @property
    def landing_prefix(self) -> str:
        return f"{RAW_PREFIX}{self.name}/"

    @property
    def bronze_table(self) -> str:
        """The feed's bronze table name, as recorded in the load audit."""
        return f"BRONZE_{self.name.upper()}_RAW"

    @property
    def silver(self) -> str:
        return f"stg_{self.name}"

    @property
    def history(self) -> str:
        return f"{self.name}_snapshot"

    @property
    def dimension(self) -> str:
        return f"dim_{self.name}"


CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
)

ACCOUNTS = Feed(
    "accounts",
    {
        "account_id": ID,
        "customer_id": ID,
        "account_type": TEXT,
        "account_status": TEXT,
        "currency": TEXT,
        "balance": MONEY,
        "created_at": TIME,
        "updated_at": TIME,
    },
)

TRANSACTIONS = Feed(
    "transactions",
    {
        "transaction_id": TEXT,
        "account_id": ID,
        "transaction_type": TEXT,
        "amount": MONEY,
        "related_account_id": ID,
        "transaction_status": TEXT,
        "transaction_date": TIME,
    },
    database_transaction="source_transaction_id",
)

FEEDS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)

# Feeds that have a latest-state table, an SCD Type 2 history and a dimension table.
VERSIONED_FEEDS = (CUSTOMERS, ACCOUNTS)
