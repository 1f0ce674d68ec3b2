"""Find near-duplicate vectors within each label using a product-quantised (IVF-PQ) index.

Each vector is stored in its nearest centroid's inverted list as a PQ code of its residual, and
probes nearby lists as a query. Distances to the members' codes come from lookup tables. A member is
pruned only if that distance exceeds the threshold by more than its own quantisation error, so
quantisation loses no matches. The rest are reranked by exact cosine similarity in double precision.

Identical vectors are indexed once. Neighbouring lists form a shard, and each vector is shuffled
once to every shard it probes. Large shards are split into tiles of bounded size. Each tile returns
one match count and one edge per vector rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.llm.quantizer import Quantizer
from tellerlake.llm.tasks import (
    Batches,
    get_string_buffers,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    map_batches,
    positions_within_segments,
)
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.graph.components import connected_components
from tellerlake.session import stored, materialize_and_clean_shuffles

ENCODED_VECTOR_SCHEMA = "home int, codes binary, error float, visits array<int>"

SAMPLE_ROWS_PER_LIST = 8
ROUNDING_MARGIN = 0.005

# Maximum number of vectors along each axis of a distance matrix.
BLOCK_ROWS = 1024


def group_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    recall: float = 0.999,
    sample_rows: int = 32_768,
    subspace_width: int = 4,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same label and dimension and their cosine similarity is at
    least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and rows
    with that id are marked ``kept``. Without a ``label_column``, all rows are compared.

    The index is trained on at most ``sample_rows`` vectors, the only ones collected to the driver,
    and then populated with every row. It probes enough lists to reach the target ``recall`` for
    pairs at the similarity threshold; recall is higher for closer pairs.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows link to each other, and null ids sort last. Other columns
    are ignored, and empty input produces empty output.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    df = vectors.select(
        *alias_columns(
            vec_id=F.col(id_column), vector=F.col(vector_column), label=label
        )
    )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    ).eqNullSafe(True)
    valid_df = df.filter(is_valid).selectExpr(
        "vec_id",
        "vector",
        "xxhash64(label, size(vector)) AS space",
        "array(xxhash64(label, vector), xxhash64(vector, label)) AS content",
    )
    distinct_df = materialize_and_clean_shuffles(
        valid_df.groupBy("space", "content")
        .agg(
            *alias_columns(
                vector="first(vector)", copies="count(*)", least_id="min(vec_id)"
            )
        )
        .withColumn("vertex", F.monotonically_increasing_id())
    )
    group_sizes = distinct_df.groupBy("space").agg(*alias_columns(n="double(count(*))"))
    num_vectors, avg_group_size = group_sizes.selectExpr(
        "sum(n)", "sum(n * n) / sum(n)"
    ).first()
    if num_vectors is None:
        matches = distinct_df.selectExpr("vertex", "0L AS links", "vertex AS leader")
    else:
        sample = _sample_unit_vectors(
            distinct_df, num_vectors, sample_rows, subspace_width
        )
        # ``avg_group_size`` is the size of a vector's label group, averaged over vectors. Use its
        # square root as the list count, and size shards so their members fill about half a tile.
        num_lists = math.ceil(
            min(math.sqrt(avg_group_size), len(sample) / SAMPLE_ROWS_PER_LIST)
        )
        num_shards = min(math.ceil(2 * avg_group_size / tile_rows), num_lists)
        quantizer = Quantizer.fit(sample, num_lists, subspace_width, min_cosine, recall)
        search_results = _search_shards(
            distinct_df, quantizer, min_cosine, num_shards, tile_rows
        )
        matches = materialize_and_clean_shuffles(search_results)

    components = connected_components(
        matches.selectExpr("vertex AS src", "leader AS dst")
    )
    linked_df = stored(
        distinct_df.drop("vector")
        .join(
            matches.groupBy("vertex").agg(*alias_columns(links="sum(links)")),
            "vertex",
            "left",
        )
        .join(components, "vertex", "left")
        .selectExpr(
            "content",
            "least_id",
            "copies - 1 + ifnull(links, 0) AS n_links",
            "ifnull(component_id, vertex) AS root",
        )
    )
    component_ids = linked_df.groupBy("root").agg(
        *alias_columns(component_id="min(least_id)")
    )
    grouped_df = lookup(
        valid_df, lookup(linked_df, component_ids, ["root"]), ["content"]
    )
    invalid_df = df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return invalid_df.union(grouped_df.select(invalid_df.columns)).selectExpr(
        "*", "vec_id <=> component_id AS kept"
    )


def _sample_unit_vectors(
    distinct_df: DataFrame, num_vectors: float, sample_rows: int, subspace_width: int
) -> np.ndarray:
    """Sample at most ``sample_rows`` unit vectors.

    They are resized to their median dimension, rounded up to a multiple of ``subspace_width``.
    """
    sampled_df = distinct_df.filter(
        f"pmod(content[0], {math.ceil(num_vectors / sample_rows)}) = 0"
    )
    sample = sampled_df.orderBy("content").limit(sample_rows).select("vector").toArrow()
    if not len(sample):
        sample = distinct_df.limit(1).toArrow()
    vectors = sample["vector"].combine_chunks()
    width = subspace_width * math.ceil(
        np.median(vectors.value_lengths()) / subspace_width
    )
    return _to_index_vectors(vectors, width)


def _search_shards(
    distinct_df: DataFrame,
    quantizer: Quantizer,
    min_cosine: float,
    num_shards: int,
    tile_rows: int,
) -> DataFrame:
    """Return each matched ``vertex`` per tile, with its ``links`` count and root (``leader``).

    Each shard is a grid of tiles. A list member is replicated to every tile in one grid column, and
    a query to every tile in one grid row.
    """
    index = distinct_df.sparkSession.sparkContext.broadcast(quantizer)
    vectors = distinct_df.select("space", "vertex", "copies", "vector")
    schema = StructType([*vectors.schema, *StructType.fromDDL(ENCODED_VECTOR_SCHEMA)])
    to_shard_sql = f"* {num_shards}L div {len(quantizer.centroids)}"
    # This DataFrame is read twice, but re-encoding is cheaper than persisting the vectors again.
    sharded_df = (
        map_batches(vectors, partial(_encode, index), schema)
        .selectExpr(
            "*",
            f"explode(array_distinct(transform(visits, v -> v {to_shard_sql}))) AS shard",
        )
        .withColumn("visits", F.expr(f"filter(visits, v -> v {to_shard_sql} = shard)"))
        .withColumn("resident", F.expr(f"home {to_shard_sql} = shard"))
    )
    grid_sizes = sharded_df.groupBy("space", "shard").agg(
        *alias_columns(
            across=f"ceil(count_if(resident) / {tile_rows})",
            down=f"ceil(count(*) / {tile_rows})",
        )
    )
    row_tiles = "sequence(own_row * across, (own_row + 1) * across - 1)"
    column_tiles = (
        "IF(resident, sequence(own_column, across * down - 1, across), array())"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(index.value, min_cosine, tile)

    return (
        lookup(
            sharded_df,
            stored(grid_sizes.filter("across > 0")),
            ["space", "shard"],
            "inner",
        )
        .withColumn("own_column", F.expr("pmod(xxhash64(vertex, 0), across)"))
        .withColumn("own_row", F.expr("pmod(xxhash64(vertex, 1), down)"))
        .withColumn(
            "tile", F.expr(f"explode(array_union({row_tiles}, {column_tiles}))")
        )
        .selectExpr(
            *schema.names,
            "shard",
            "tile",
            "resident AND tile % across = own_column AS member",
            "tile div across = own_row AS visitor",
        )
        .groupBy("space", "shard", "tile")
        .applyInArrow(search, "vertex long, links long, leader long")
    )


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or pad to ``width``, which never increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        positions_within_segments(lengths) < width
    ]
    return matrix


def _to_index_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    return _normalize_vectors(vectors, width).astype(np.float32)


def _encode(index: Broadcast[Quantizer], batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            vectors = _to_index_vectors(block["vector"], index.value.width)
            list_ids = index.value.nearest_lists(vectors).astype(np.int32)
            codes, errors = index.value.encode(vectors, list_ids[:, 0])
            # Compare each pair only once, in the higher-numbered of its two lists.
            probe_mask = list_ids >= list_ids[:, :1]
            new_columns = {
                "home": list_ids[:, 0].copy(),
                "codes": to_binary_array(
                    np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
                ),
                "error": errors,
                "visits": to_list_array(
                    lengths_to_offsets(probe_mask.sum(axis=1)), list_ids[probe_mask]
                ),
            }
            yield pa.record_batch(
                dict(zip(block.column_names, block.columns)) | new_columns
            )


def _search_tile(quantizer: Quantizer, min_cosine: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("vertex").combine_chunks()
    vertex_ids = tile["vertex"].to_numpy()
    copies = tile["copies"].to_numpy()
    encoded = tile.select(["vertex", "vector", "home", "codes", "error"])
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for member_rows, query_rows in _iter_candidate_blocks(tile):
        left, right = _find_similar_pairs(
            quantizer, min_cosine, encoded.take(member_rows), encoded.take(query_rows)
        )
        left, right = member_rows[left], query_rows[right]
        np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
        roots = _merge_components(roots, left, right)
    return pa.table(
        {"vertex": vertex_ids, "links": link_counts, "leader": vertex_ids[roots]}
    ).filter(link_counts > 0)


def _iter_candidate_blocks(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of member and query row indices for each inverted list."""
    assigned_lists = tile["home"].to_numpy()
    probes = tile["visits"].combine_chunks()
    member_rows = np.flatnonzero(tile["member"].to_numpy())
    query_rows = probes.value_parent_indices().to_numpy()
    probed_lists = probes.flatten().to_numpy()
    is_query = tile["visitor"].to_numpy()[query_rows]
    for list_id in np.intersect1d(assigned_lists[member_rows], probed_lists[is_query]):
        sides = (
            member_rows[assigned_lists[member_rows] == list_id],
            query_rows[is_query & (probed_lists == list_id)],
        )
        yield from product(
            *(np.array_split(s, math.ceil(len(s) / BLOCK_ROWS)) for s in sides)
        )


def _find_similar_pairs(
    quantizer: Quantizer, min_cosine: float, members: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member and query indices of matching pairs in one block of an inverted list."""
    list_id = members["home"][0].as_py()
    query_vectors = queries["vector"].combine_chunks()
    codes = get_string_buffers(members["codes"].combine_chunks())[1].reshape(
        len(members), -1
    )
    distances = quantizer.distances(
        codes, list_id, _to_index_vectors(query_vectors, quantizer.width)
    )
    max_distance = (
        math.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy() + ROUNDING_MARGIN
    )
    is_ordered = queries["vertex"].to_numpy() < members["vertex"].to_numpy()[:, None]
    is_candidate = (distances <= max_distance[:, None]) & (
        is_ordered | (queries["home"].to_numpy() != list_id)
    )

    member_rows = np.flatnonzero(is_candidate.any(axis=1))
    query_rows = np.flatnonzero(is_candidate.any(axis=0))
    if not len(member_rows):
        return member_rows, query_rows
    member_matrix = _normalize_vectors(
        members["vector"].combine_chunks().take(member_rows), len(query_vectors[0])
    )
    query_matrix = _normalize_vectors(
        query_vectors.take(query_rows), len(query_vectors[0])
    )
    left, right = np.nonzero(
        is_candidate[np.ix_(member_rows, query_rows)]
        & (member_matrix @ query_matrix.T >= min_cosine)
    )
    return member_rows[left], query_rows[right]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find array and return the smallest index in each node's component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
