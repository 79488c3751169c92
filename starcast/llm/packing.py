"""Pack tokenized documents into training sequences with little padding and few splits.

A document is split into pieces only if it is longer than a sequence. Choosing which lengths share a sequence is then a
cutting-stock problem over the length histogram. Pieces are ranked by length, and each piece's rank determines its
sequence within the chosen patterns. The few pieces that fit no low-waste pattern are concatenated and split at
sequence boundaries.

Token ids are serialized as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.batches import map_batches
from starcast.llm.cutting_stock import Pattern, choose_patterns
from starcast.llm.rows import join_by_id
from starcast.llm.tasks.tokens import TOKEN_DTYPE, BatchTokenizer, chunk_documents
from starcast.operators.frames import create_small_df
from starcast.operators.ordering import with_running_total
from starcast.storage import stage

MAX_LENGTH = 2048
EOS_ID = 1

_SLOT_SCHEMA = "size bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = MAX_LENGTH,
    eos_id: int = EOS_ID,
    n_bins: int = 256,
    cut_cost: float = 0.01,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into pieces ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    Each document is tokenized in full and followed by ``eos_id``, and every token belongs to exactly one piece.
    ``start`` is the piece's position in its document and ``offset`` its position in its sequence, which has no gaps.
    Sequences are numbered from 0. See :func:`assign_to_sequences` for ``n_bins`` and ``cut_cost``.

    A null or empty text yields only the EOS token. Every row is a separate document, even if its id is null or
    duplicated, and other columns are not read. Pieces of equal length are ranked by ``doc_id`` and ``start``. Texts are
    tokenized only once.
    """
    # A broadcast value persists in each Python worker, so later tasks reuse the words cached by earlier ones.
    tokenizer_cache = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    chunks = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        lambda batch: chunk_documents(
            batch, BatchTokenizer(tokenizer_cache.value), eos_id, max_length
        ),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
    pieces = stage(
        chunks.withColumn("piece", F.monotonically_increasing_id()), compression="zstd"
    )
    assignments = assign_to_sequences(
        pieces.select("piece", "length", "doc_id", "start"),
        max_length,
        n_bins,
        cut_cost,
    )
    byte_offset, n_bytes = (
        (F.col(name) * TOKEN_DTYPE.itemsize).cast("int")
        for name in ("skipped", "length")
    )
    return join_by_id(pieces.drop("length"), assignments, "piece").select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        F.col("ids").substr(byte_offset + 1, n_bytes).alias("ids"),
    )


def assign_to_sequences(
    pieces: DataFrame,
    max_length: int = MAX_LENGTH,
    n_bins: int = 256,
    cut_cost: float = 0.01,
) -> DataFrame:
    """Map ``(piece, length, doc_id, start)`` rows to assignments ``(piece, skipped, length, sequence_id, offset)``.

    A split piece produces two rows, and ``skipped`` is the row's token offset within the piece. Lengths are rounded up
    into about ``n_bins`` histogram bins. Pieces are split rather than assigned to a pattern whose wasted fraction
    exceeds ``cut_cost``.
    """
    bin_width = next(
        width
        for width in range(max(max_length // n_bins, 1), 0, -1)
        if max_length % width == 0
    )
    ranked, _ = with_running_total(
        pieces, ["length", "doc_id", "start", "piece"], F.lit(1), "rank"
    )
    ranked = ranked.withColumns(
        {"rank": F.col("rank") - 1, "size": F.ceil(F.col("length") / bin_width)}
    )
    demand = np.zeros(max_length // bin_width, np.int64)
    for size, count in ranked.groupBy("size").count().collect():
        demand[size - 1] = count
    patterns = choose_patterns(demand, cut_cost)

    # Safe to broadcast: there is one slot per size in each pattern, regardless of the number of pieces.
    slots = F.broadcast(
        create_small_df(
            pieces.sparkSession, _allocate_slots(patterns, demand), _SLOT_SCHEMA
        )
    )
    join_condition = (ranked["size"] == slots["size"]) & F.col("rank").between(
        F.col("first_rank"), F.col("end_rank") - 1
    )
    assignments = ranked.join(slots, join_condition, "left").select(
        "piece",
        "length",
        "rank",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    unsplit = assignments.where(F.isnotnull("sequence_id")).select(
        "piece",
        F.lit(0).alias("skipped"),
        "length",
        "sequence_id",
        (end_offset - F.col("length")).alias("offset"),
    )
    return unsplit.unionByName(
        _concat_and_chunk(
            assignments.where(F.isnull("sequence_id")),
            sum(patterns.values()),
            max_length,
        )
    )


def build_sequences(
    pieces: DataFrame, max_length: int = MAX_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of :func:`pack_documents` into ``(sequence_id, n_tokens, offsets, ids)`` rows.

    ``ids`` is padded to ``max_length`` unless ``n_tokens`` is a power of two. ``offsets`` holds each piece's start.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(max_length)
        .cast("int")
    )
    padded = F.rpad(
        ids,
        padded_length * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _allocate_slots(
    patterns: dict[Pattern, int], demand: np.ndarray
) -> list[tuple[int, ...]]:
    """Allocate a contiguous range of piece ranks to each size used by each pattern."""
    next_rank = (np.cumsum(demand) - demand).tolist()
    first_sequence = 0
    slots = []
    for pattern, n_sequences in patterns.items():
        for index in np.flatnonzero(pattern).tolist():
            first_rank = next_rank[index]
            next_rank[index] += pattern[index] * n_sequences
            slots.append(
                (
                    index + 1,
                    first_rank,
                    next_rank[index],
                    pattern[index],
                    first_sequence,
                )
            )
        first_sequence += n_sequences
    return slots


def _concat_and_chunk(
    pieces: DataFrame, first_sequence: int, max_length: int
) -> DataFrame:
    """Concatenate pieces in rank order and split them at sequence boundaries."""
    with_totals, _ = with_running_total(
        pieces.select("piece", "length", "rank"), ["rank"], F.col("length"), "end"
    )
    sequence_indices = F.expr(
        f"sequence((end - length) div {max_length}, (end - 1) div {max_length})"
    )
    piece_start = F.col("end") - F.col("length")
    sequence_start = F.col("number") * max_length
    chunk_start = F.greatest(piece_start, sequence_start)
    chunk_end = F.least("end", sequence_start + max_length)
    return with_totals.withColumn("number", F.explode(sequence_indices)).select(
        "piece",
        (chunk_start - piece_start).alias("skipped"),
        (chunk_end - chunk_start).alias("length"),
        (first_sequence + F.col("number")).alias("sequence_id"),
        (chunk_start - sequence_start).alias("offset"),
    )
