"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

Follows Lee et al., "Deduplicating training data makes language models better" (2022). A suffix
array for the full corpus would not fit on one machine, so the data is partitioned such that
identical *windows* (substrings of the minimum match length) end up in the same suffix array:

1. Select an *anchor* covering about half of each window, based only on its content. Adjacent
   windows usually share an anchor, so anchors are about a third of a window apart. This is the
   mod-minimizer of Groot Koerkamp and Pibiri (2024).
2. Keep windows with a duplicate anchor, since no others can repeat. Group them by their anchor's
   first occurrence, merging consecutive windows into one *passage*.
3. Build a suffix array over each group's passages to find identical windows.
4. To handle skew, salt anchors that are too frequent for one task across several groups. Each of
   those groups emits one digest per distinct window, and the digests are compared across groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithbook.llm.batches import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    chunk_slices,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from kithbook.llm.corpus import (
    ROW_KEY,
    limit_per_key,
    salted_join,
    to_keyed_rows,
    empty_if_null,
    row_key_columns,
)
from kithbook.llm.suffix_array import adjacent_common_prefixes, suffix_array
from kithbook.operators.joins import lookup
from kithbook.sources.workspace import ScratchSpace, materialize

WINDOW_BYTES = 200
MIN_WINDOW_BYTES = 16
# Approximate upper bound on passage bytes per suffix array.
GROUP_BYTES = 2**22
# Long texts are split into segments of this many windows. Passages never cross a segment boundary.
_SEGMENT_BYTES = 2**16
_CHUNK_BYTES = 2**18
# Inclusive range of UTF-8 continuation bytes.
_UTF8_CONTINUATION_RANGE = (b"\x80", b"\xbf")

_ANCHORS_SCHEMA = "id_key bigint, text_key bigint, start int, windows int, anchor bigint, occurrences int"
_MATCHES_SCHEMA = "id_key bigint, text_key bigint, start int, end int, digest bigint, digest_rest bigint"


def find_repeated_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the UTF-8 byte ``spans`` covered by duplicate windows, for each row key that has any.

    Spans are maximal and sorted. A window is a duplicate if it occurs at any other position, in the
    same row or another. ``group_bytes`` bounds task memory and does not affect the result.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"the window must have at least {MIN_WINDOW_BYTES} bytes")
    texts = documents.select(
        *row_key_columns(), F.col("text").cast("binary").alias("bytes")
    ).filter(F.octet_length("bytes") >= window)
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch:
        texts = _cap_duplicate_rows(texts, scratch)
        with ScratchSpace(spark) as anchor_scratch:
            anchors = anchor_scratch.materialize(_extract_anchors(texts, window))
            passage_groups = scratch.materialize(
                _assign_passage_groups(anchors, window, group_bytes)
            )
        passage = F.substring(
            "bytes", F.col("start") + 1, F.col("windows") + window - 1
        )
        matches = scratch.materialize(
            texts.join(passage_groups, ROW_KEY)
            .select(*ROW_KEY, "start", "group", "is_spread", passage.alias("bytes"))
            .repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(partial(_search_groups, window=window), _MATCHES_SCHEMA)
        )
        return materialize(_merge_spans(_confirm_matches(matches)))


def remove_repeats(
    documents: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add each row's duplicate spans as ``removed`` and its remaining text as ``kept_bytes``.

    All occurrences are removed, so duplicate rows lose all their text. Null text is treated as
    empty, and texts shorter than the window are kept. The two output columns are overwritten if
    they exist; other columns are preserved.
    """
    kept_bytes = _remove_spans(F.col("bytes"), F.col("spans")).cast("binary")
    row = (
        F.col("row")
        .withField("removed", F.col("spans"))
        .withField("kept_bytes", kept_bytes)
    )
    return (
        _join_repeated_spans(documents, window, group_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def strip_repeated_text(
    documents: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Like :func:`remove_repeats`, but update ``text`` instead of adding columns.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8.
    """
    data = F.col("bytes")
    aligned_spans = F.transform(
        "spans",
        lambda span: _span(
            _snap_to_char_boundary(data, span["start"], 1),
            _snap_to_char_boundary(data, span["end"], -1),
        ),
    )
    row = F.col("row").withField("text", _remove_spans(data, aligned_spans))
    return (
        _join_repeated_spans(documents, window, group_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def _join_repeated_spans(
    documents: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    return (
        to_keyed_rows(documents)
        .join(find_repeated_spans(documents, window, group_bytes), ROW_KEY, "left")
        .select(
            "row",
            F.coalesce("spans", F.array()).alias("spans"),
            empty_if_null("row.text").cast("binary").alias("bytes"),
        )
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _snap_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    candidates = F.array(*(offset + direction * step for step in range(4)))
    boundaries = F.filter(
        candidates,
        lambda pos: ~F.substring(data, pos + 1, 1).between(*_UTF8_CONTINUATION_RANGE),
    )
    return F.coalesce(F.get(boundaries, 0), offset)


def _remove_spans(data: Column, spans: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.octet_length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", gaps)


def _cap_duplicate_rows(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep at most two rows per row key to avoid skewing a single task.

    Rows with the same key have the same text and spans, and two copies are enough to mark every
    window as a duplicate.
    """
    counts = texts.groupBy(ROW_KEY).count()
    hot_keys = scratch.materialize(counts.filter(F.col("count") > 2).select(ROW_KEY))
    if hot_keys.isEmpty():
        return texts
    capped_rows = scratch.materialize(
        limit_per_key(texts.join(hot_keys, ROW_KEY, "left_semi"), 2)
    )
    return texts.join(hot_keys, ROW_KEY, "left_anti").unionByName(capped_rows)


def _extract_anchors(texts: DataFrame, window: int) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.octet_length("bytes") - window, F.lit(_SEGMENT_BYTES)
    )
    segment = F.substring("bytes", F.col("start") + 1, _SEGMENT_BYTES + window - 1)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["bytes"], _SEGMENT_BYTES):
                yield _find_anchors(batch[chunk], window)

    return (
        texts.withColumn("start", F.explode(starts))
        .withColumn("bytes", segment)
        .mapInArrow(process_batches, _ANCHORS_SCHEMA)
    )


def _find_anchors(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one row per run of consecutive windows with the same anchor."""
    data, offsets = to_byte_buffer(segments["bytes"])
    n_candidates = (window - 7) // 2
    packed_hashes = (sliding_uint64(data) * GOLDEN_RATIO_64 >> 32 << 32) | np.arange(
        len(data), dtype=np.uint64
    )
    window_pos = np.arange(len(data) - window + 1, dtype=np.uint32)
    min_pos = _sliding_minimum(packed_hashes, 2 * n_candidates)[
        : len(window_pos)
    ].astype(np.uint32)
    anchor_pos = min_pos - (min_pos - window_pos >= n_candidates) * np.uint32(
        n_candidates
    )

    starts = np.union1d(run_starts(anchor_pos), offsets[:-1])
    segment_ids = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(window_pos)), offsets[segment_ids + 1] - window + 1
    )
    starts, ends, segment_ids = (
        values[starts < ends] for values in (starts, ends, segment_ids)
    )

    anchor_bytes = window - n_candidates + 1
    words = sliding_uint64(data)[
        anchor_pos[starts, None] + np.arange(0, anchor_bytes - 7, 8)
    ]
    hashes = mix64(
        words + mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64))
    ).sum(axis=1)
    # Collapse runs of identical anchors, which recur every few bytes in periodic text.
    first_indices = run_starts(segment_ids, hashes)
    return pa.record_batch(
        _resolve_locations(
            segments,
            segment_ids[first_indices],
            (starts - offsets[segment_ids])[first_indices],
        )
        | {
            "windows": np.add.reduceat(ends - starts, first_indices).astype(np.int32),
            "anchor": hashes[first_indices].view(np.int64),
            "occurrences": np.diff(first_indices, append=len(starts)).astype(np.int32),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _resolve_locations(
    rows: pa.RecordBatch | pa.Table, row_indices: np.ndarray, offset: np.ndarray
) -> dict:
    """Convert segment or passage offsets to row keys and document-relative ``start`` offsets."""
    start = (rows["start"].to_numpy()[row_indices] + offset).astype(np.int32)
    return {name: rows[name].to_numpy()[row_indices] for name in ROW_KEY} | {
        "start": start
    }


def _assign_passage_groups(
    anchors: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    """Merge candidate duplicate windows into passages and assign each to a comparison ``group``."""
    load = F.col("load")
    # Anchors with a higher byte load use narrower regions to keep group sizes bounded.
    load_tier = F.pow(8, F.ceil(F.log(8.0, load)))
    region = F.col("home") - F.col("home") % F.ceil(
        group_bytes * (window // 3) / load_tier
    )
    # Use each document's hash as a base offset, so one integer identifies a position in the corpus.
    global_offset = F.shiftrightunsigned(F.xxhash64(*ROW_KEY), 2) + F.col("start")
    duplicate_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(F.col("windows") + window).alias("load"),
            F.min(global_offset).alias("home"),
        )
        .filter(F.col("occurrences") > 1)
        .select(
            "anchor",
            F.xxhash64(region, load_tier).alias("region"),
            F.ceil(2 * load / group_bytes).alias("parts"),
        )
    )
    segment_id = F.floor(F.col("start") / _SEGMENT_BYTES)
    salt = F.pmod(F.xxhash64(*ROW_KEY, segment_id), "parts")
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    end = F.col("start") + F.col("windows")
    is_contiguous = (
        F.lag(_segment_boundary(end, segment_id))
        .over(window_spec)
        .eqNullSafe(_segment_boundary(F.col("start"), segment_id))
    )
    return (
        salted_join(
            anchors.drop("occurrences"), duplicate_anchors, "anchor", spread_by="id_key"
        )
        .withColumns(
            {"group": F.xxhash64("region", salt), "is_spread": F.col("parts") > 1}
        )
        .withColumn("passage", F.count_if(~is_contiguous).over(window_spec))
        .groupBy(*ROW_KEY, "passage", "group", "is_spread")
        .agg(
            F.min("start").alias("start"),
            (F.max(end) - F.min("start")).alias("windows"),
        )
        .drop("passage")
    )


def _segment_boundary(offset: Column, segment_id: Column) -> Column:
    return F.struct(
        offset.alias("offset"), segment_id.alias("stretch"), "group", "is_spread"
    )


def _search_groups(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in a stream of passages sorted by group, in chunks of complete groups."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        group_starts = run_starts(table["group"].to_numpy())
        offsets = lengths_to_offsets(pc.binary_length(table["bytes"]).to_numpy())
        chunk_starts = group_starts[run_starts(offsets[group_starts] // _CHUNK_BYTES)]
        for start, end in pairwise(chunk_starts):
            yield from _search_passages(table[start:end], window)
        pending = table[chunk_starts[-1] :].to_batches()
    if pending:
        yield from _search_passages(pa.Table.from_batches(pending), window)


def _search_passages(passages: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """The repeated spans of passages, and a digest of each distinct window of spread groups."""
    encoded = passages["bytes"].combine_chunks().dictionary_encode()
    row_to_text = encoded.indices.to_numpy()
    data, offsets = to_byte_buffer(encoded.dictionary)
    byte_to_text = parent_indices(np.diff(offsets)).astype(np.int32)
    in_bounds = np.arange(len(data)) + window <= offsets[byte_to_text + 1]

    suffixes = suffix_array(data, window)
    suffixes = suffixes[in_bounds[suffixes]]
    first_indices = np.flatnonzero(
        adjacent_common_prefixes(data, suffixes, window) < window
    )
    occurrences = np.add.reduceat(
        np.bincount(row_to_text)[byte_to_text[suffixes]], first_indices
    )
    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[suffixes + 1] = np.repeat(
        occurrences > 1, np.diff(first_indices, append=len(suffixes))
    )

    starts, ends = np.flatnonzero(np.diff(is_duplicate)).reshape(-1, 2).T
    run_offsets = np.searchsorted(starts, offsets)
    counts = np.diff(run_offsets)[row_to_text]
    run_indices = concat_ranges(run_offsets[row_to_text], counts)
    spans = _resolve_locations(
        passages,
        parent_indices(counts),
        (starts - offsets[byte_to_text[starts]])[run_indices],
    )
    null_digests = pa.nulls(len(run_indices), pa.int64())
    yield _build_match_batch(
        spans, (ends - starts)[run_indices] + window - 1, null_digests, null_digests
    )

    salted_rows = np.flatnonzero(passages["is_spread"].to_numpy())
    if len(salted_rows):
        text_to_row = np.full(len(offsets) - 1, -1)
        text_to_row[row_to_text[salted_rows]] = salted_rows
        window_pos = np.maximum.reduceat(
            np.where(text_to_row[byte_to_text[suffixes]] < 0, -1, suffixes),
            first_indices,
        )
        window_pos = np.sort(window_pos[window_pos >= 0])
        text = data.tobytes()
        digests = (
            xxhash.xxh3_128_digest(text[pos : pos + window])
            for pos in window_pos.tolist()
        )
        digest_halves = np.fromiter(digests, "V16").view(np.int64).reshape(-1, 2).T
        locations = _resolve_locations(
            passages,
            text_to_row[byte_to_text[window_pos]],
            window_pos - offsets[byte_to_text[window_pos]],
        )
        yield _build_match_batch(locations, window, *digest_halves)


def _build_match_batch(
    locations: dict, length: np.ndarray | int, digest, digest_rest
) -> pa.RecordBatch:
    end = (locations["start"] + length).astype(np.int32)
    return pa.record_batch(
        locations | {"end": end, "digest": digest, "digest_rest": digest_rest}
    )


def _confirm_matches(matches: DataFrame) -> DataFrame:
    """Return within-group matches and candidate windows whose digest also occurs in another group."""
    digest_cols = ["digest", "digest_rest"]
    candidates = matches.filter(F.col("digest").isNotNull())
    duplicate_digests = (
        candidates.groupBy(digest_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(digest_cols)
    )
    return matches.filter(F.col("digest").isNull()).unionByName(
        lookup(candidates, duplicate_digests, digest_cols)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "span", F.count_if(F.col("start") > prev_max_end).over(window_spec)
        )
        .groupBy(*ROW_KEY, "span")
        .agg(_span(F.min("start"), F.max("end")).alias("bounds"))
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )
