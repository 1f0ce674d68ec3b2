"""Skew-resistant running totals and lag/lead lookups per key.

A window partitioned by account sorts all of the busiest account's rows in a single task. `scan`
returns the same results, but splits hot keys into slices of consecutive rows:

1. Sample a bounded number of rows by hash as slice boundaries. A key gets boundaries in proportion
   to its row count, so nearly all keys get none.
2. Evaluate the window per key and slice.
3. Aggregate each slice of a split key into one summary row. A window over those few rows computes
   each slice's carry-in from the other slices, which is merged into its partial result.

The result is exact for any choice of boundaries; they only affect how evenly the work is spread.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tellerlake.functions.values import prevent_inlining, zero_if_null
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.session import checkpointed, shuffle_partitions

# Inputs with at most this many rows are too small to benefit from slicing.
MAX_UNSLICED_ROWS_SETTING = "spark.tellerlake.scan.uncutRows"
MAX_UNSLICED_ROWS = 100_000

# Slices vary in size, so each task gets several. MAX_SLICES bounds the size of both broadcasts.
SLICES_PER_TASK = 8
MAX_SLICES = 2**15


@dataclass(frozen=True)
class Measure:
    """A column added by `scan`, defined by the four functions needed to compute it in slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> Measure:
    """Sum ``value`` up to and including the current row; 0 if there are no non-null values."""
    return Measure(
        lambda window: zero_if_null(F.sum(value).over(_cumulative_frame(window))),
        lambda sort_key: F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            _preceding_frame(slice_window)
        ),
        lambda partial, carry_in: partial + zero_if_null(carry_in),
    )


def key_total(value: Column) -> Measure:
    """Sum ``value`` over all rows with the same key."""
    return Measure(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            _unbounded_frame(slice_window)
        ),
        lambda partial, total: F.coalesce(total, partial),
    )


def preceding_max(value: Column) -> Measure:
    """Get the maximum ``value`` before the current row."""
    return Measure(
        lambda window: F.max(value).over(_preceding_frame(window)),
        lambda sort_key: F.max(value),
        lambda summary, slice_window: F.max(summary).over(
            _preceding_frame(slice_window)
        ),
        F.greatest,
    )


def previous_non_null(value: Column) -> Measure:
    """Get the last non-null ``value`` before the current row."""
    return Measure(
        lambda window: F.last(value, ignorenulls=True).over(_preceding_frame(window)),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
    )


def previous_row(*columns: str) -> Measure:
    """Get the previous row's ``columns`` as a struct, or null for the key's first row."""
    return previous_non_null(F.struct(*columns))


def next_row(*columns: str) -> Measure:
    """Get the next row's ``columns`` as a struct, or null for the key's last row."""
    value = F.struct(*columns)
    return Measure(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, slice_window: F.lead(summary).over(slice_window),
    )


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add ``measures``, computed per key in ascending ``order`` with nulls first.

    ``order`` must be unique within a key. The input is checkpointed because it is read repeatedly.
    """
    uncut_rows = int(
        rows.sparkSession.conf.get(MAX_UNSLICED_ROWS_SETTING, str(MAX_UNSLICED_ROWS))
    )
    return _scan(rows, keys, order, measures, uncut_rows)


def sliced_scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Run `scan` with slicing always on, for rows so wide that even small inputs benefit."""
    return _scan(rows, keys, order, measures, uncut_rows=0)


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    uncut_rows: int,
) -> DataFrame:
    spark = rows.sparkSession
    observation = Observation()
    rows = checkpointed(rows.observe(observation, F.count("*").alias("rows")))
    row_count = observation.get["rows"]
    if row_count <= uncut_rows:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: m.within_slice(window) for name, m in measures.items()}
        )

    num_slices = min(SLICES_PER_TASK * shuffle_partitions(spark), MAX_SLICES)
    max_boundaries = 2 * num_slices - 1
    boundaries = checkpointed(
        _sample_slice_boundaries(
            rows, keys, order, max(row_count // num_slices, 2), max_boundaries
        )
    )
    with_boundaries = lookup(rows, F.broadcast(boundaries), keys)
    split_key_rows = _with_slice(
        with_boundaries.filter("_cuts IS NOT NULL"), order, max_boundaries
    )
    carry_in = _compute_slice_carry_in(split_key_rows, keys, order, measures)

    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    partial = _with_slice(with_boundaries, order, max_boundaries).withColumns(
        {name: m.within_slice(window) for name, m in measures.items()}
    )
    merged = {
        name: m.merge(F.col(name), F.col("_carried")[name])
        for name, m in measures.items()
    }
    joined = lookup(partial, F.broadcast(carry_in), [*keys, "_slice"])
    return joined.select(*rows.columns, *alias_columns(**merged))


def _sample_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_slice: int,
    max_boundaries: int,
) -> DataFrame:
    """Sample about one in ``rows_per_slice`` sort keys into a sorted ``_cuts`` array per key."""
    row_hash = F.xxhash64(*keys, *order)
    return (
        rows.filter(F.pmod(row_hash, F.lit(rows_per_slice)) == 0)
        .select(*keys, *order)
        .orderBy(row_hash)
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
    )


def _with_slice(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace ``_cuts`` with ``_slice``, the number of boundaries at or before the row.

    The binary search is unrolled so that it stays in generated code and never copies the array.
    Its result must not be inlined: the expression would triple in size with every step.
    """
    sort_key = f"struct({', '.join(order)})"
    rows = rows.withColumn("_slice", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_slice + {1 << bit}"
        step_sql = f"IF(get(_cuts, {candidate} - 1) <= {sort_key}, {candidate}, _slice)"
        rows = rows.withColumn("_slice", F.expr(step_sql))
    return rows.drop("_cuts").withColumn("_slice", prevent_inlining(F.col("_slice")))


def _compute_slice_carry_in(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row of carry-in values per slice of a split key, so at most two per boundary."""
    sort_key = F.struct(*order)
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_in = [
        m.from_other_slices(F.col(name), slice_window).alias(name)
        for name, m in measures.items()
    ]
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(*[m.slice_summary(sort_key).alias(name) for name, m in measures.items()])
        .select(*keys, "_slice", F.struct(*carry_in).alias("_carried"))
    )
