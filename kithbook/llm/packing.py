"""Pack documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999),
and Fleszar and Hindi (2002) for starting each bin with the longest item.

The packing plan is built from a histogram of piece lengths, so its size depends on the capacity
rather than the corpus size. Each piece is then assigned by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithbook.llm.tokens import ID_BYTES, token_count
from kithbook.operators.skew import get_max_salt_buckets
from kithbook.sources.workspace import materialize

SEQUENCE_CAPACITY = 1024


class PackingPattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences packed that way."""

    copies: dict[int, int]
    sequences: int


class _Slot(NamedTuple):
    """A rank range of same-length pieces assigned to a pattern, and its first piece's position."""

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Greedily fill each sequence as fully as possible, starting with the longest remaining piece.

    A pattern stays optimal while enough of its pieces remain, so it is reused until they run out.
    This at least halves a count of at most ``capacity / length``, so there are fewer than
    ``3 * capacity`` patterns.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    remaining = +Counter(histogram)
    patterns = []
    while remaining:
        longest = Counter([max(remaining)])
        piece_counts = longest + solve_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        num_sequences = min(
            remaining[length] // count for length, count in piece_counts.items()
        )
        remaining -= Counter(
            {length: count * num_sequences for length, count in piece_counts.items()}
        )
        patterns.append(PackingPattern(dict(piece_counts), num_sequences))
    return patterns


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``target``.

    Bit s of the ``sums`` bitset is set if the lengths tried so far can sum to s. Long pieces are
    tried first and short ones are used as little as possible, saving them to fill later gaps.
    """
    sums, mask, history = 1, (2 << target) - 1, []
    for length in sorted((size for size in available if size <= target), reverse=True):
        if sums >> target:
            break
        history.append((length, sums))
        for _ in range(min(available[length], target // length)):
            sums |= (sums << length) & mask
    remaining = sums.bit_length() - 1
    selected = Counter()
    for length, previous_sums in reversed(history):
        while not previous_sums >> remaining & 1:
            remaining -= length
            selected[length] += 1
    return selected


def split_into_pieces(
    documents: DataFrame,
    token_ids: Column,
    capacity: int = SEQUENCE_CAPACITY,
    separator_id: int = 0,
) -> DataFrame:
    """Append the separator to each document's tokens and split them if they exceed ``capacity``.

    Returns one row per piece with only ``doc_id``, ``start``, ``length``, ``doc_tokens`` and
    ``ids``. A document with no tokens yields just the separator. Each row is split independently,
    even if its ``doc_id`` is null or duplicated.
    """
    terminated_ids = F.concat(
        F.coalesce(token_ids, F.lit(b"")), _token_id_literal(separator_id)
    )
    starts = F.sequence(F.lit(0), token_count("ids") - 1, F.lit(capacity))
    start = F.col("start")
    return (
        documents.select("doc_id", terminated_ids.alias("ids"))
        .select("*", F.explode(starts).alias("start"))
        .select(
            "doc_id",
            "start",
            F.least(token_count("ids") - start, F.lit(capacity)).alias("length"),
            token_count("ids").alias("doc_tokens"),
            F.substring(
                "ids", ID_BYTES * start.cast("int") + 1, ID_BYTES * capacity
            ).alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack rows by ``length``, assigning contiguous, zero-based ``sequence_id`` and ``offset``.

    Those two columns are overwritten if present, and all others are preserved. Pieces of the same
    length are assigned in hash order. Duplicate rows each get their own position, and empty input
    produces no sequences. The result is independent of the input partitioning.
    """
    row = F.struct("*")
    hashed_pieces = materialize(
        pieces.select("length", F.xxhash64(row).alias("lot"), row.alias("row"))
    )
    patterns = plan_sequences(
        dict(hashed_pieces.groupBy("length").count().take(capacity + 1)), capacity
    )
    slots = pa.Table.from_pylist(
        [slot._asdict() for slot in _iter_slots(patterns)],
        pa.schema([(name, pa.int64()) for name in _Slot._fields]),
    )
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div copies")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return (
        _rank_within_length(hashed_pieces)
        .join(F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, ordered by the row hash (``lot``).

    Lengths can be heavily skewed, so each length is ranked in buckets by the hash's leading bits.
    """
    bucket_bits = get_max_salt_buckets(pieces.sparkSession).bit_length() - 1
    bucketed = pieces.withColumn("part", F.shiftright("lot", 64 - bucket_bits))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    bucket_offsets = (
        bucketed.groupBy("length", "part")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("lot")) - 1
    )
    return bucketed.join(bucket_offsets, ["length", "part"]).withColumn(
        "rank", F.col("before") + rank_in_bucket
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[_Slot]:
    next_rank, sequence_id = Counter(), 0
    for piece_counts, num_sequences in patterns:
        offset = 0
        for length, count in piece_counts.items():
            first_rank = next_rank[length]
            next_rank[length] += count * num_sequences
            yield _Slot(
                length, first_rank, next_rank[length], count, sequence_id, offset
            )
            offset += count * length
        sequence_id += num_sequences


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and piece ``lengths``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    num_tokens = F.sum("length").cast("int")
    padded_length = F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)
    token_ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        F.rpad(token_ids, ID_BYTES * padded_length, _token_id_literal(pad_id)).alias(
            "ids"
        ),
        pieces["length"].alias("lengths"),
    )


def _token_id_literal(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(ID_BYTES, "little"))
