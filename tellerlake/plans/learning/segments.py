"""Customer segmentation by holdings and activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.values import money_total
from tellerlake.operators.frames import alias_columns
from tellerlake.session import checkpointed, run_in_parallel
from tellerlake.sources.inputs import read_input

MEASURES = ("accounts", "total_balance", "transactions", "total_amount")

# K-means converges to a local optimum, so try several seeds and keep the lowest-cost model.
KMEANS_NUM_STARTS = 3

# A measure whose standard deviation is at most this value is treated as constant.
ROUNDING_TOLERANCE = 1e-12


def build_customer_profiles(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute `MEASURES` for every customer, filling missing values with 0."""
    activity = (
        transactions.filter("transaction_status = 'COMPLETED'")
        .groupBy("account_id")
        .agg(*alias_columns(transactions="count(*)", amount="sum(amount)"))
    )
    holdings = (
        accounts.join(activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                accounts="count(*)",
                total_balance=money_total("balance"),
                transactions="sum(transactions)",
                total_amount=money_total("amount"),
            )
        )
    )
    return (
        customers.select("customer_id")
        .join(holdings, "customer_id", "left")
        .fillna(0, MEASURES)
    )


def assign_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed, standardised measures."""
    profiles = checkpointed(profiles)
    log_exprs = [f"log1p(greatest({name}, 0))" for name in MEASURES]
    stats = profiles.selectExpr(
        *[f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs]
    )
    scaled_columns = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(log_exprs, stats.first())
        if stddev and stddev > ROUNDING_TOLERANCE
    ]
    if not scaled_columns:
        return profiles.withColumn("segment", F.lit(0))

    features = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_columns))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            features
        )

    models = run_in_parallel(profiles.sparkSession, fit, range(KMEANS_NUM_STARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by account count, balance, transaction count and transaction amount."""
    tables = ("src_customers", "src_accounts", "src_transactions")
    profiles = build_customer_profiles(
        *[read_input(spark, data_dir, table) for table in tables]
    )
    return assign_segments(profiles, segments)
