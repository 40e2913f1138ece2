"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from a histogram of piece lengths, so its cost does not depend on the size of the corpus.
Pieces are then assigned to slots by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwire.llm.corpus import stored, generate_temp_column_names
from haulwire.llm.tokenizing import ID_BYTES
from haulwire.operators.sizing import get_shuffle_partitions
from haulwire.sources.tables import create_literal_df

SEQUENCE_TOKENS = 2048
_MAX_BROADCAST_SLOTS = 500_000
_SHARDS_PER_TASK = 8


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``filled`` tokens, run-length encoded as (piece length, repeats)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int


def split_into_pieces(
    docs: DataFrame, ids: Column, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append ``end_id`` to each document's token ids and split them into full-length pieces plus any remainder.

    Each piece has ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``; other columns are dropped. An empty
    text yields one piece containing only ``end_id``. Every row is split, even if its ``doc_id`` is null or duplicated.
    """
    tokenized = docs.select(
        "doc_id",
        F.concat(ids, F.lit(end_id.to_bytes(ID_BYTES, "little"))).alias("all_ids"),
    )
    doc_tokens = F.expr(f"length(all_ids) div {ID_BYTES}")

    def build_piece(start: Column) -> Column:
        piece_ids = F.substring(
            "all_ids",
            (start * ID_BYTES + 1).cast("int"),
            F.lit(sequence_tokens * ID_BYTES),
        )
        length = F.least(doc_tokens - start, F.lit(sequence_tokens))
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            piece_ids.alias("ids"),
            doc_tokens.alias("doc_tokens"),
        )

    starts = F.sequence(F.lit(0), doc_tokens - 1, F.lit(sequence_tokens))
    return tokenized.select("doc_id", F.inline(F.transform(starts, build_piece)))


def plan_packing_patterns(
    histogram: Mapping[int, int], sequence_tokens: int = SEQUENCE_TOKENS
) -> list[PackingPattern]:
    """Assign piece lengths in descending order to the shortest packs, creating new packs when none has room.

    Identical packs are updated in bulk. Each length splits at most one pattern and starts at most two new ones.
    """
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].filled + length <= sequence_tokens:
            filled, runs, count = shortest = heapq.heappop(packs)
            if count > remaining:
                heapq.heappush(packs, shortest._replace(count=count - remaining))
            new_runs = (
                (*runs[:-1], (length, runs[-1][1] + 1))
                if runs[-1][0] == length
                else (*runs, (length, 1))
            )
            heapq.heappush(
                packs, PackingPattern(filled + length, new_runs, min(count, remaining))
            )
            remaining -= min(count, remaining)
        max_repeats = sequence_tokens // length
        for repeats, count in (max_repeats, remaining // max_repeats), (
            remaining % max_repeats,
            1,
        ):
            if repeats and count:
                heapq.heappush(
                    packs, PackingPattern(repeats * length, ((length, repeats),), count)
                )
    return sorted(packs, reverse=True)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based and leave no gaps.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and ``sequence_tokens``. Other columns are preserved and
    go through one shuffle. Duplicate pieces each get their own position, and empty input gives empty output.
    Sequences with the same pattern have consecutive ids, so shuffle them before training.
    """
    pieces = stored(pieces)
    histogram = dict(pieces.groupBy("length").count().take(sequence_tokens + 1))
    if not all(length in range(1, sequence_tokens + 1) for length in histogram):
        raise ValueError(f"every piece must have from 1 to {sequence_tokens} tokens")
    shard_col, rank_offset_col, rank_col, slot_col = generate_temp_column_names(
        pieces, "shard", "before", "rank", "slot"
    )

    # Rank within evenly sized shards to avoid skew: most pieces may share one length, usually that of a full sequence.
    shard_size = (
        sum(histogram.values()) // (_SHARDS_PER_TASK * get_shuffle_partitions(pieces))
        + 1
    )
    shard_counts = ",".join(
        str(histogram.get(length, 0) // shard_size + 1)
        for length in range(sequence_tokens + 1)
    )
    row_hash = F.xxhash64(
        *(f"`{name}`" for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    shard_id = F.pmod(
        F.xxhash64("doc_id", "start"), F.expr(f"array({shard_counts})[int(length)]")
    )
    sharded = pieces.withColumn(shard_col, shard_id)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(shard_col)
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", shard_col)
        .count()
        .select("length", shard_col, rank_offset.alias(rank_offset_col))
    )
    rank_in_shard = (
        F.row_number().over(
            Window.partitionBy("length", shard_col).orderBy("doc_id", "start", row_hash)
        )
        - 1
    )
    ranked = sharded.join(shard_offsets, ["length", shard_col]).withColumn(
        rank_col, F.col(rank_offset_col) + rank_in_shard
    )

    slot_rows = list(_iter_slots(plan_packing_patterns(histogram, sequence_tokens)))
    schema = "length long, first_rank long, end_rank long, repeats long, first_sequence long, offset long"
    slots = create_literal_df(pieces.sparkSession, slot_rows, schema).select(
        F.struct("*").alias(slot_col)
    )
    slot = F.col(slot_col)
    join_condition = (
        (F.col("length") == slot["length"])
        & (F.col(rank_col) >= slot["first_rank"])
        & (F.col(rank_col) < slot["end_rank"])
    )
    rank_in_slot = F.col(rank_col) - slot["first_rank"]
    position_exprs = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", rank_in_slot, slot["repeats"]),
        "offset": slot["offset"] + rank_in_slot % slot["repeats"] * slot["length"],
    }
    assigned = ranked.join(
        F.broadcast(slots) if len(slot_rows) <= _MAX_BROADCAST_SLOTS else slots,
        join_condition,
    )
    return (
        assigned.select(pieces["*"], rank_col, slot_col)
        .withColumns(position_exprs)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its ordered ``pieces``, for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(
        concatenated_ids,
        sequence_tokens * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), piece_metadata.alias("pieces")
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each pattern, with the rank range of its pieces and the position of the first piece."""
    next_rank, first_sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * pattern.count, repeats, first_sequence_id, offset
            next_rank[length] += repeats * pattern.count
            offset += repeats * length
        first_sequence_id += pattern.count
