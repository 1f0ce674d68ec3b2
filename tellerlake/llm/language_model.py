"""Score whole documents with a recurrent language model trained on the corpus itself.

Tokens are the words of a text, with A-Z lowercased, plus one end token. The model predicts units
(output classes). The end token and the most frequent words each have their own unit. Every other
word maps to the unit for its word shape and gets a share of that unit's probability proportional to
its corpus count; one count per shape is reserved for unseen words. This gives every word its own
probability while only the fixed-size model is broadcast.

Training runs for one epoch over all training documents. Tasks train model replicas, whose
parameters are then averaged. Replicas that start untrained would diverge, so the first wave is a
single task, and each later wave is several times larger and starts from the previous average.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.gru import END_TOKEN_ID, Gru, GruSettings
from tellerlake.llm.tasks import Batches, lengths_to_offsets, map_batches, sanitize_text
from tellerlake.llm.word_blocks import (
    NUM_WORD_SHAPES,
    Block,
    CorpusCounts,
    build_word_blocks,
)
from tellerlake.operators.frames import alias_columns
from tellerlake.session import materialize_and_clean_shuffles

WAVE_GROWTH = 8

SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Unit ids: `END_TOKEN_ID`, word shapes, then ``frequent`` word hashes by descending count."""

    frequent: pa.Array

    def of_words(self, block: Block) -> np.ndarray:
        """Return the unit id of each distinct word in a block. The empty word is the end token."""
        ranks = (
            pc.index_in(block.hashes.view(np.int64), self.frequent)
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(
            END_TOKEN_ID,
            1 + np.where(ranks < 0, block.shapes, NUM_WORD_SHAPES + ranks)[1:],
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: GruSettings = GruSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on rows where ``held_out`` is not true and return a `SCORE_SCHEMA` row per input row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same for a
    unigram baseline with add-one smoothing. ``n_known`` counts the row's tokens seen in training,
    and ``train_tokens`` is the total number of training tokens.

    A null, empty or blank text consists of just the end token. Duplicate rows and rows without an
    id are trained on and scored like any other, and other columns are ignored. Without training
    rows, unit probabilities are roughly uniform. Empty input returns no rows. ``score`` depends
    slightly on how ``docs`` is partitioned; no other column does.
    """
    if settings.units <= NUM_WORD_SHAPES:
        raise ValueError(f"the network needs more than {NUM_WORD_SHAPES} units")
    held_out = held_out.eqNullSafe(True)
    doc = F.struct(
        *alias_columns(doc_id=F.col(id_column).cast("long"), held_out=held_out)
    )
    blocks = build_word_blocks(
        docs.select(
            *alias_columns(doc=doc, text=sanitize_text(text_column), counted=~held_out)
        )
    )
    train_blocks = blocks.filter("counted")

    token_counts = materialize_and_clean_shuffles(
        CorpusCounts(train_blocks, _count_tokens).table()
    )
    top_tokens = token_counts.orderBy(F.desc("count"), "key").limit(
        settings.units - NUM_WORD_SHAPES - 1
    )
    units = Vocabulary(top_tokens.toArrow()["key"].combine_chunks())
    unit_counts = _sum_vectors(
        train_blocks, partial(_count_units, units, settings), settings.units
    )
    model = _train_model(train_blocks, units, Gru.from_counts(settings, unit_counts))

    score_fn = partial(
        _score_block, units, unit_counts, token_counts.count(), settings, model.numbers
    )
    return CorpusCounts(blocks, _count_tokens).revisit(score_fn, SCORE_SCHEMA)


def _tokens(block: Block) -> np.ndarray:
    return np.insert(block.codes, np.cumsum(block.lengths), 0)


def _count_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(block.hashes)
    return block.hashes[order], np.bincount(_tokens(block))[order]


def _iter_unit_sequences(units: Vocabulary, batches: Batches):
    for batch in batches:
        for row_index in range(len(batch)):
            block = Block.read(batch, row_index)
            yield units.of_words(block)[_tokens(block)]


def _vector_to_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"place": np.arange(values.size), "value": values.astype(float).ravel()}
    )


def _sum_vectors(blocks: DataFrame, map_fn, size: int) -> np.ndarray:
    """Sum the vectors that ``map_fn`` emits as rows, aggregating on the executors."""
    elements = map_batches(blocks, map_fn, "place long, value double")
    sums = elements.groupBy("place").agg(F.sum("value").alias("sum")).toArrow()
    vector = np.zeros(size)
    vector[sums["place"].to_numpy()] = sums["sum"].to_numpy()
    return vector


def _count_units(units: Vocabulary, settings: GruSettings, batches: Batches) -> Batches:
    for sequence in _iter_unit_sequences(units, batches):
        yield _vector_to_batch(np.bincount(sequence, minlength=settings.units))


def _train_model(blocks: DataFrame, units: Vocabulary, model: Gru) -> Gru:
    """Train in waves. Each stored file has one ``task`` id, so a wave reads only its own files."""
    start_task, last_task = blocks.selectExpr(
        "ifnull(min(task), 0)", "ifnull(max(task), -1)"
    ).first()
    wave_size = 1
    while start_task <= last_task:
        wave_blocks = blocks.filter(
            F.col("task").between(start_task, start_task + wave_size - 1)
        )
        train_fn = partial(_train_local_model, units, model.settings, model.numbers)
        weighted_sums = _sum_vectors(wave_blocks, train_fn, model.numbers.size + 1)
        if weighted_sums[-1]:
            mean_params = (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
            model = Gru(model.settings, mean_params.reshape(model.numbers.shape))
        start_task = start_task + wave_size
        wave_size = wave_size * WAVE_GROWTH
    return model


def _train_local_model(
    units: Vocabulary, settings: GruSettings, numbers: np.ndarray, batches: Batches
) -> Batches:
    """Train a replica and yield its parameters weighted by token count, followed by that count."""
    model = Gru(settings, numbers.copy())
    token_count = 0
    for sequence in _iter_unit_sequences(units, batches):
        model.train(sequence)
        token_count += len(sequence)
    if token_count:
        yield _vector_to_batch(np.append(model.numbers, 1.0) * token_count)


def _score_block(
    units: Vocabulary,
    unit_counts: np.ndarray,
    distinct_tokens: int,
    settings: GruSettings,
    numbers: np.ndarray,
    block: Block,
    totals: np.ndarray,
) -> pa.Table:
    counts = np.empty_like(totals)
    counts[np.argsort(block.hashes)] = totals
    unit_ids = units.of_words(block)
    tokens = _tokens(block)
    lengths = block.lengths + 1
    is_shape = (unit_ids != END_TOKEN_ID) & (unit_ids <= NUM_WORD_SHAPES)
    prob_given_unit = np.where(
        is_shape, np.maximum(counts, 1) / (unit_counts[unit_ids] + 1), 1
    )
    unit_log_probs = Gru(settings, numbers).log_probabilities(
        unit_ids[tokens], lengths
    ) / np.log(10)
    train_tokens = int(unit_counts.sum())
    unigram_log_probs = np.log10((counts + 1) / (train_tokens + distinct_tokens + 1))
    sum_per_doc = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
    return pa.table(
        {
            **block.doc_columns,
            "n_tokens": lengths,
            "n_known": sum_per_doc(np.sign(counts)[tokens]),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": sum_per_doc(unigram_log_probs[tokens]),
            "score": sum_per_doc(unit_log_probs + np.log10(prob_given_unit)[tokens]),
        }
    )
