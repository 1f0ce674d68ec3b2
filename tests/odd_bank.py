"""Generate a small banking dataset with frequent edge cases and malformed records.

All people, contact details and corrupt payloads are synthetic. Timestamps and amounts are sampled
from short lists of values at the jobs' thresholds, so ties and exact boundary values are common.
The data is skewed: one account has a third of the rows.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tellerlake.feeds import (
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    ID,
    MONEY,
    TEXT,
    TIME,
    TRANSACTIONS,
    Feed,
)
from tellerlake.functions.times import EPOCH, MICROSECOND, MILLISECOND
from tests.building import payload

CUSTOMER_IDS = [*range(1, 30), -3, 2**40]
ACCOUNT_IDS = [*range(1, 40), -7, 2**41]

# The third anchor falls in New York's daylight saving time gap.
ANCHOR_TIMES = [
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 1, 31, 23, 59),
    datetime(2025, 3, 9, 2, 0),
    datetime(2025, 3, 31, 0, 0),
]
BOUNDARY_INTERVALS = [
    timedelta(seconds=s) for s in (0, 1, 60, 1800, 3600, 86_400, 3 * 86_400, 7 * 86_400)
]
AMOUNTS = "10 10 10.50 11 12 900 1000 1000 5000 9000 9999.99 10000 0.01 0 -5 12345678.91".split()
LOAD_TIMES = [
    datetime(2025, 1, 10),
    datetime(2025, 2, 1) - MICROSECOND,
    datetime(2025, 2, 1),
    datetime(2025, 2, 1, 0, 5),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 6),
]
MALFORMED_VALUES = {
    ID: [None, "7", "6.5", 3.0, "n/a", "", 10**30, True],
    MONEY: [None, "82.235", -0.005, 1.25e7, "NaN", "1,250.50", "", 1e30],
    TIME: [
        None,
        "",
        "2025-02-30T00:00:00Z",
        "2025-03-09 02:30:00",
        "2025-01-05T11:07:44+02:00",
    ],
    TEXT: [None, "", " Active", "deposit", 'Zoë "Z" 李', "é" * 101, 17, False],
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "17",
    "{}",
    '{"after":[1]}',
    '{"after":"x","op":"d"}',
]


class _BankDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.offsets = Counter()

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self, null_probability: float = 0.0) -> datetime | None:
        if self.sometimes(null_probability):
            return None
        jitter = self.pick([0, 0, 0, 1, -1, 1000]) * MICROSECOND
        return self.pick(ANCHOR_TIMES) + self.pick(BOUNDARY_INTERVALS) + jitter

    def account_id(self) -> int:
        return self.pick([1, self.pick(ACCOUNT_IDS[:5]), self.pick([*ACCOUNT_IDS, 99])])

    def customer(self, customer_id: int) -> dict:
        email_number = self.random.randrange(400)
        phone_suffix = self.random.randrange(200)
        return {
            "customer_id": customer_id,
            "first_name": self.pick(["Ana", "Ana ", 'O"Neil\\', "美咲", "Line\nbreak"]),
            "last_name": self.pick(["Berg", "Bérg", "Bérg", "🙂"]),
            "email": self.pick(
                [
                    f"p{email_number}@example.com",
                    f" P{email_number}@EXAMPLE.com",
                    "none",
                ]
            ),
            "phone": self.pick(
                [None, f"555-0{phone_suffix:03d}", f"(555) 0{phone_suffix:03d}", "12"]
            ),
            "created_at": self.time(0.1),
            "updated_at": self.time(0.03),
        }

    def account(self, account_id: int) -> dict:
        return {
            "account_id": account_id,
            "customer_id": self.pick([account_id % 33] * 5 + [1, 77]),
            "account_type": self.pick(["Checking"] * 6 + ["Savings"]),
            "balance": Decimal(self.pick(AMOUNTS)),
            "currency": self.pick(["USD"] * 8 + ["EUR", "usd"]),
            "account_status": self.pick(["Active"] * 9 + ["Closed", "Frozen", None]),
            "created_at": self.time(0.1),
            "updated_at": self.time(0.03),
        }

    def transaction(self, number: int) -> dict:
        return {
            "transaction_id": f"{'aZé'[number % 3]}{number}",
            "account_id": self.account_id(),
            "transaction_type": self.pick(
                ["DEPOSIT", "WITHDRAWAL", "TRANSFER"] * 4 + ["FEE"]
            ),
            "amount": Decimal(self.pick(AMOUNTS)),
            "related_account_id": None if self.sometimes(0.1) else self.account_id(),
            "transaction_status": self.pick(
                ["COMPLETED"] * 8 + ["FAILED", "PENDING", "completed"]
            ),
            "transaction_date": self.time(0.05),
        }

    def row(self, feed: Feed) -> dict:
        if feed is CUSTOMERS:
            return self.customer(self.pick([*CUSTOMER_IDS, 50]))
        if feed is ACCOUNTS:
            return self.account(self.account_id())
        return self.transaction(self.random.randrange(500))

    def message(self, feed: Feed) -> dict:
        row = self.row(feed)
        key = {feed.key: row[feed.key]}
        if self.sometimes(0.15):
            field_name = self.pick(list(feed.fields))
            row[field_name] = self.pick(MALFORMED_VALUES[feed.fields[field_name]])
        if self.sometimes(0.03):
            field_name = self.pick(list(row))
            row[field_name.upper()] = self.pick(
                [row.pop(field_name), [1], {"nested": 1}]
            )
        source = {
            "lsn": None if self.sometimes(0.03) else self.random.randrange(150),
            "ts_ms": (
                None if self.sometimes(0.03) else (self.time() - EPOCH) // MILLISECOND
            ),
            "snapshot": self.pick(["false", "false", "true", "last", False]),
            "txId": self.random.randrange(1000),
            "table": feed.name,
        }
        if self.sometimes(0.06):
            payload_json = payload(
                self.pick([None, row]), "d", self.pick([key, key, None]), **source
            )
        else:
            payload_json = payload(
                row, self.pick(["c", "c", "u", "u", "u", "r", None]), **source
            )
        if self.sometimes(0.05):
            payload_json = self.pick(
                [
                    *MALFORMED_PAYLOADS,
                    payload_json[:-9],
                    payload_json + "x",
                    payload_json * 2,
                    f"[{payload_json}]",
                ]
            )
        elif self.sometimes(0.05):
            payload_json = payload_json.replace(", ", ",\n")

        partition = self.random.randrange(2)
        self.offsets[feed, partition] += self.pick([1] * 30 + [2, 64, 200])
        return {
            "kafka_topic": feed.topic,
            "kafka_partition": partition,
            "kafka_offset": self.offsets[feed, partition],
            "kafka_key": self.pick([json.dumps(key)] * 20 + [None, "{broken"]),
            "kafka_timestamp": self.time(0.05),
            "payload": payload_json,
        }

    def bronze(self, feed: Feed, num_messages: int) -> list[dict]:
        rows = []
        for _ in range(num_messages):
            row = self.message(feed) | {
                "source_file": f"{feed.landing_prefix}old-{self.random.randrange(12)}.parquet",
                "loaded_at": self.pick(LOAD_TIMES),
            }
            row["ingestion_timestamp"] = row["loaded_at"] - timedelta(
                days=self.pick([0, 0, 1, 40])
            )
            reloaded_at = row["loaded_at"] + timedelta(days=25)
            reloaded = row | {"loaded_at": reloaded_at}
            redelivered = reloaded | {
                "ingestion_timestamp": reloaded_at,
                "source_file": "raw/again",
            }
            rows += (
                [row, self.pick([row, reloaded, redelivered])]
                if self.sometimes(0.1)
                else [row]
            )
        return self.random.sample(rows, len(rows))

    def landing(self) -> tuple[list[dict], list[dict]]:
        objects, records = [], []
        for file_index in range(60):
            feed = self.pick(FEEDS)
            prefix = self.pick(
                [feed.landing_prefix] * 6 + ["raw/accounts_old/", "RAW/accounts/"]
            )
            partition_path = self.pick(
                ["year=2025/month=04/day=02/hour=03/"] * 3 + ["", "a b/raw/"]
            )
            key = f"{prefix}{partition_path}{file_index}{self.pick(['.parquet'] * 8 + ['.PARQUET', '.tmp'])}"
            object_keys = [key, key.replace(key[:3], "processed", 1)][
                : self.pick([1, 1, 1, 2])
            ]
            objects += [
                (object_key, self.random.randrange(9000), self.time())
                for object_key in object_keys
            ]
            for _ in range(self.pick([0, 1, 3, 6])):
                row = self.message(self.pick([feed] * 9 + [ACCOUNTS])) | {
                    "object_key": key
                }
                for field_name in ("kafka_timestamp", "ingestion_timestamp"):
                    row[field_name] = f"{self.time().isoformat()}+00:00"
                    if self.sometimes(0.03):
                        row[field_name] = self.pick(MALFORMED_VALUES[TIME][1:])
                records += [row, row | {"kafka_timestamp": None}][
                    : self.pick([1, 1, 1, 2])
                ]
        return objects, records

    def audit(self, paths: list[str]) -> list[dict]:
        rows = []
        for path in paths:
            for _ in range(self.pick([0, 0, 1, 1, 3])):
                started_at = self.time()
                row = {
                    "table_name": self.pick([ACCOUNTS] * 5 + [CUSTOMERS]).bronze_table,
                    "file_name": path.rpartition("/")[2],
                    "source_path": path,
                    "rows_loaded": self.pick([0, 12, 40]),
                    "status": self.pick(
                        ["SUCCESS", "SUCCESS", "FAILED", "FAILED", "success"]
                    ),
                    "started_at": started_at,
                    "completed_at": started_at,
                }
                rows += [row] * self.pick([1, 1, 2])
        return rows

    def broker(self) -> list[dict]:
        rows = []
        for _ in range(120):
            row = self.message(self.pick(FEEDS))
            value = (row.pop("payload") or "").encode()
            key = (row["kafka_key"] or "").encode()
            row |= {
                "kafka_topic": self.pick(
                    [row["kafka_topic"]] * 9 + ["other.public.accounts"]
                ),
                "kafka_key": self.pick([key] * 9 + [None, b"a\xffb"]),
                "kafka_value": self.pick([value] * 9 + [None, b"\xff" + value]),
                "kafka_timestamp": self.pick([row["kafka_timestamp"]] * 9 + [EPOCH]),
            }
            rows += [row] * self.pick([1, 1, 1, 3])
        return self.random.sample(rows, len(rows))


def _generate_transfer_cycles(generator: _BankDataGenerator) -> list[dict]:
    """Generate a three-account cycle with several transfers per leg, some just past a 3-day window."""
    hour_offsets_by_leg = {
        (1, 2): (0, 0, 1, 50),
        (2, 3): (0, 1, 71, 72),
        (3, 1): (1, 72, 72.001, 100),
    }
    return [
        generator.transaction(0)
        | {
            "transaction_id": f"cycle-{sender}-{i}",
            "account_id": sender,
            "related_account_id": receiver,
            "transaction_type": "TRANSFER",
            "transaction_status": "COMPLETED",
            "amount": Decimal(1000 + i),
            "transaction_date": datetime(2025, 2, 15) + timedelta(hours=hour_offset),
        }
        for (sender, receiver), hour_offsets in hour_offsets_by_leg.items()
        for i, hour_offset in enumerate(hour_offsets)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return rows for every table in a data directory, keyed by table name."""
    generator = _BankDataGenerator(seed)
    message_counts = {CUSTOMERS: 150, ACCOUNTS: 500, TRANSACTIONS: 900}
    transactions = [
        generator.transaction(number) for number in range(900)
    ] + _generate_transfer_cycles(generator)
    bronze_tables = {
        f"bronze_{feed.name}": generator.bronze(feed, count)
        for feed, count in message_counts.items()
    }
    loaded_files = sorted(
        {row["source_file"] for rows in bronze_tables.values() for row in rows}
    )
    objects, records = generator.landing()
    return bronze_tables | {
        "src_customers": [
            generator.customer(customer_id) for customer_id in CUSTOMER_IDS
        ],
        "src_accounts": [
            generator.account(account_id) for account_id in [*ACCOUNT_IDS, 60, 61, 62]
        ],
        "src_transactions": transactions,
        "fraud_reviews": [
            (
                transaction["transaction_id"],
                generator.pick([True, False, None]),
                generator.time(0.1),
            )
            for transaction in generator.random.choices(transactions, k=150)
        ],
        "landing_objects": objects,
        "landing_records": records,
        "load_audit": generator.audit(loaded_files + [key for key, *_ in objects]),
        "broker_messages": generator.broker(),
    }
