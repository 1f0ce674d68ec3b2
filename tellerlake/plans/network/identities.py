"""Customer identity resolution based on shared emails and phone numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import CUSTOMERS
from tellerlake.operators.changes import filter_valid_keys
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.graph.components import connected_components
from tellerlake.plans.warehouse.staging import read_events
from tellerlake.session import checkpointed

MIN_PHONE_DIGITS = 7


def normalize_email(email: Column) -> Column:
    """Trim an email and lowercase its ASCII letters, or return null if it has no @."""
    return F.when(
        email.contains("@"),
        F.translate(F.trim(email), ascii_uppercase, ascii_lowercase),
    )


def normalize_phone(phone: Column) -> Column:
    """Return a phone number's digits, or null if there are fewer than `MIN_PHONE_DIGITS`."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def find_identity_clusters(events: DataFrame) -> DataFrame:
    """Return each customer's cluster ID (the cluster's minimum customer ID) and cluster size.

    Customers sharing a contact are linked to the minimum ID among them rather than pairwise, so
    the edge count stays linear even when millions share a placeholder number.
    """
    contact = F.explode(
        F.array(normalize_email(F.col("email")), normalize_phone(F.col("phone")))
    )
    contacts = checkpointed(
        events.select("customer_id", contact.alias("contact")).distinct()
    )
    valid_contacts = contacts.dropna()
    min_ids = valid_contacts.groupBy("contact").agg(
        *alias_columns(dst="min(customer_id)")
    )
    edges = lookup(valid_contacts, min_ids, ["contact"]).selectExpr(
        "customer_id AS src", "dst"
    )
    clusters = connected_components(edges).withColumnRenamed("vertex", "customer_id")
    return (
        contacts.select("customer_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(component_id, customer_id) AS cluster_id",
            "coalesce(component_size, 1) AS cluster_size",
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that have ever shared an email or phone, directly or transitively."""
    return find_identity_clusters(
        filter_valid_keys(read_events(spark, data_dir, CUSTOMERS), CUSTOMERS)
    )
