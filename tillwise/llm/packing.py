"""Pack document pieces into training sequences with little padding by solving a cutting-stock problem.

Spark ranks the pieces and builds a histogram of their lengths. Cutting patterns are chosen from the histogram alone
and assigned contiguous rank ranges, so each piece is mapped to its sequence with a lookup.

Some length distributions waste space under any pattern, for example when every piece is just over half a sequence.
In that case the least-filled sequences are removed and their pieces are *redistributed*: concatenated into one token
stream and split to fill the free space in the remaining sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    get,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from tillwise.functions.literals import typed_literal, bucket_index
from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.cutting_stock import cutting_patterns, round_up_rare_sizes
from tillwise.llm.frames import unique_column_name
from tillwise.llm.sharding import prefix_sums

ID_BYTES = 4


@dataclass(frozen=True)
class PackingPlan:
    """Mapping from pieces, ranked by length, to sequences. Its size depends only on the sequence length.

    Each entry in ``stretches`` is a rank range assigned round-robin to ``uses`` sequences starting at ``sequence``.
    If ``uses`` is 0, the range is redistributed instead, taking ``size`` tokens per piece from stream offset
    ``token``. Each entry in ``rooms`` describes free space: the sequences starting at ``sequence`` each receive
    ``size`` redistributed tokens, from stream offset ``token``.
    """

    stretches: list[dict[str, int]]
    rooms: list[dict[str, int]]

    @classmethod
    def of(cls, demand: np.ndarray, max_padding: float) -> PackingPlan:
        capacity = len(demand) - 1
        sizes = np.arange(len(demand))
        patterns = sorted(cutting_patterns(demand), key=lambda entry: entry[0] @ sizes)
        total_tokens = int(demand @ sizes)
        num_sequences = sum(uses for _, uses in patterns)
        max_sequences = (
            int(total_tokens / (capacity * (1 - max_padding)))
            if max_padding < 1
            else num_sequences
        )
        surplus = max(
            num_sequences - max(max_sequences, -(-total_tokens // capacity)), 0
        )

        rank_ranges = []
        gaps = []
        next_rank = lengths_to_offsets(demand).tolist()
        sequence_id = 0
        stream_tokens = 0
        free_tokens = 0
        for pattern, uses in patterns:
            num_removed = min(uses, surplus)
            uses, surplus, gap_size = (
                uses - num_removed,
                surplus - num_removed,
                int(capacity - pattern @ sizes),
            )
            for size, copies in zip(
                sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist()
            ):
                for num_pieces, num_targets in (
                    (num_removed * copies, 0),
                    (uses * copies, uses),
                ):
                    if num_pieces:
                        rank_range = {
                            "rank": next_rank[size],
                            "sequence": sequence_id,
                            "token": stream_tokens,
                            "size": size,
                        }
                        rank_ranges.append({**rank_range, "uses": num_targets})
                        next_rank[size] += num_pieces
                stream_tokens += num_removed * copies * size
            if uses and free_tokens < stream_tokens:
                gaps.append(
                    {"sequence": sequence_id, "token": free_tokens, "size": gap_size}
                )
            sequence_id = sequence_id + uses
            free_tokens = free_tokens + uses * gap_size
        return cls(sorted(rank_ranges, key=lambda rank_range: rank_range["rank"]), gaps)


def pack_pieces(
    pieces: DataFrame,
    max_length: int,
    max_padding: float = 0.005,
    max_rounding: float = 0.003,
) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    For planning, rare lengths are rounded up, adding at most a fraction ``max_rounding`` of all tokens. Any further
    padding is at most a fraction ``max_padding`` or less than one sequence. Pieces are split only if this bound
    cannot be met otherwise. A split piece becomes several rows flagged by ``is_cut``, each with its own ``start``,
    ``length`` and slice of the binary ``ids``. Setting ``max_padding`` to 1 disables splitting.

    Pieces must be non-empty and no longer than a sequence. Ties are broken by ``doc_id`` and ``start``, duplicate
    rows are each packed, and empty input returns no rows.
    """
    checked_length = expr(f"if(length BETWEEN 1 AND {max_length}, length, 0) AS length")
    ranked = prefix_sums(pieces, [checked_length, "doc_id", "start"], col("length"))
    histogram = np.zeros(max_length + 1, np.int64)
    for length, count in ranked.stored.groupBy("sort_key.length").count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {max_length}"
        )

    plan = PackingPlan.of(round_up_rare_sizes(histogram, max_rounding), max_padding)
    running_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("rows_before"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    skipped_col = unique_column_name(pieces, "skipped")
    packed = ranked.rows_with(
        _assign_sequences(ranked.frame, plan),
        "sequence_id",
        (F.sum("length").over(running_window) - col("length")).alias("offset"),
        expr("length < size AS is_cut"),
        col("skipped").alias(skipped_col),
        "length",
    )
    updates = {"start": col("start") + col(skipped_col)}
    if plan.rooms and ("ids", "binary") in pieces.dtypes:
        byte_offset, length = (
            (ID_BYTES * col(name)).cast("int") for name in (skipped_col, "length")
        )
        updates["ids"] = substring("ids", byte_offset + 1, length)
    return packed.withColumns(updates).drop(skipped_col)


def assemble_sequences(
    packed: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, n_tokens, doc_ids, starts, piece_lengths, ids)``, with ``ids`` padded to ``max_length``.

    The three parallel arrays give each piece's source document, start position and length, in sequence order.
    """
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("pieces")
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, ID_BYTES * max_length, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
    )
    provenance_exprs = (
        "pieces.doc_id AS doc_ids",
        "pieces.start AS starts",
        "pieces.length AS piece_lengths",
    )
    return sequences.select(
        "sequence_id", "n_tokens", *map(expr, provenance_exprs), padded.alias("ids")
    )


def _assign_sequences(ranked: DataFrame, plan: PackingPlan) -> DataFrame:
    """Add ``sequence_id``, plus the offset in the piece (``skipped``) and ``length`` of the slice assigned to it."""
    with_ranges = ranked.withColumn(
        "stretch", _lookup_floor_entry(plan.stretches, "rank", col("rows_before"))
    )
    round_robin_id = expr(
        "stretch.sequence + (rows_before - stretch.rank) % stretch.uses"
    )
    if not plan.rooms:
        return with_ranges.withColumns(
            {"sequence_id": round_robin_id, "skipped": lit(0), "length": col("size")}
        )

    def lookup_sequence_id(stream_offset: Column) -> Column:
        gap = _lookup_floor_entry(plan.rooms, "token", stream_offset)
        return gap["sequence"] + call_function(
            "div", stream_offset - gap["token"], gap["size"]
        )

    is_redistributed = col("stretch.uses") == 0
    start = col("first")
    end = col("first") + col("size")
    sequence_ids = when(
        is_redistributed,
        sequence(lookup_sequence_id(start), lookup_sequence_id(end - 1)),
    ).otherwise(array(round_robin_id))
    return (
        with_ranges.withColumn(
            "first", expr("stretch.token + (rows_before - stretch.rank) * stretch.size")
        )
        .withColumn("sequence_id", explode(sequence_ids))
        .withColumn(
            "room",
            when(
                is_redistributed,
                _lookup_floor_entry(plan.rooms, "sequence", col("sequence_id")),
            ),
        )
        .withColumn(
            "opens",
            expr("room.token + (sequence_id - room.sequence) * room.size - first"),
        )
        .withColumn("skipped", expr("greatest(opens, 0)"))
        .withColumn("length", expr("least(opens + room.size, size) - skipped"))
    )


def _lookup_floor_entry(
    entries: list[dict[str, int]], field: str, value: Column
) -> Column:
    """Return the last plan entry whose ``field`` is at most ``value``. Entries must be sorted by ``field``."""
    table = typed_literal(
        entries,
        "array<struct<rank long, sequence long, token long, size long, uses long>>",
    )
    return get(
        table, bucket_index(value, [entry[field] for entry in entries[1:]], "long")
    )
