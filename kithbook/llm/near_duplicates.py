"""Near-duplicate detection and removal using a Jaccard self-join on word n-grams with MinHash LSH.

See Broder, "On the resemblance and containment of documents" (1997), and Leskovec, Rajaraman and
Ullman, "Mining of massive datasets", chapter 3.

Exact duplicates collapse into one *node*. Two nodes are candidates if their signatures share a
band, and each candidate pair is verified on the full n-gram sets. Pairs are never materialized as
rows:

1. Nodes are grouped by their lowest candidate and compared with the group's most representative
   node, the *pivot*. Nodes close to the pivot form a *core*. Jaccard distance satisfies the triangle
   inequality, so all pairs in a core are linked, and a core of any size needs only one comparison
   per node.
2. For the remaining pairs, similar nodes are grouped into *blocks* of bounded size, and two blocks
   that share a band form a *tile*. A single task verifies all candidate pairs in a tile and emits
   one row per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithbook.llm.batches import (
    GOLDEN_RATIO_64,
    chunked_udf,
    chunk_slices,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    split_words,
)
from kithbook.llm.corpus import (
    ROW_KEY,
    limit_per_key,
    salted_join,
    to_keyed_rows,
    empty_if_null,
    row_key_columns,
)
from kithbook.operators.components import connected_components
from kithbook.sources.workspace import ScratchSpace, materialize

# Target text size per block. Each text counts as at least _MIN_WEIGHT bytes, which bounds the
# number of texts in a block.
BLOCK_BYTES = 2**22
_MIN_WEIGHT = 2**12
# N-grams found in more than this many texts of a tile are counted by matrix multiplication.
# The rest are counted pairwise.
_COMMON_NGRAM_THRESHOLD = 16
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings, including the target recall for pairs exactly at the threshold."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def __post_init__(self) -> None:
        if not (self.words > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "words must be positive, threshold in (0, 1] and recall in (0, 1)"
            )
        self.banding()

    @property
    def least(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs on the boundary."""
        return Fraction(self.threshold).limit_denominator()

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band that achieve the target recall.

        Uses as many rows per band as possible to minimize the number of candidates.
        """
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = min(self.threshold**rows_per_band, self.recall)
            num_bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-collision_prob)
            )
            if num_bands * rows_per_band <= self.max_hashes:
                return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return hash_ngrams(words.hashes(), words.per_text, self.words)

    def ngram_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct n-gram hashes of each text in ascending order."""
        for chunk in chunk_slices(texts):
            ngrams, counts = self.ngrams(texts[chunk])
            for text_ngrams in map(
                np.sort, np.split(ngrams, lengths_to_offsets(counts)[1:-1])
            ):
                yield text_ngrams[run_starts(text_ngrams)]

    def band_hashes(self, texts: pa.Array) -> pa.Array:
        """Return one hash per band of each text's MinHash signature."""
        num_bands, rows_per_band = self.banding()
        ngrams, counts = self.ngrams(texts)
        ngrams, starts = ngrams.astype(np.uint32), lengths_to_offsets(counts)[:-1]
        seeds = mix64(
            GOLDEN_RATIO_64
            * np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
        )
        min_hashes = [
            np.minimum.reduceat(ngrams * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        hashes = (
            mix64(np.stack(min_hashes, axis=1) + seeds)
            .reshape(-1, rows_per_band)
            .sum(axis=1)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(hashes) + 1, num_bands), hashes.view(np.int64)
        )


def jaccard_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows that meet the similarity threshold, including duplicate texts
    and duplicate rows. A class is a connected component of the similarity graph. Its ``class_id``
    is its lowest ``doc_id``, which is null only if all of its ids are null. A text shorter than one
    n-gram only matches texts with the same words, and null text is treated as empty. Other columns
    are ignored. ``block_bytes`` bounds memory per task and does not affect the result.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        # By the triangle inequality, two texts within half the maximum distance of a pivot are
        # within the maximum distance of each other.
        rows, nodes = _similarity_join(
            documents, config, (1 + config.least) / 2, block_bytes, scratch
        )
        classes = nodes.groupBy("label").agg(
            F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        node_classes = salted_join(nodes, classes, "label", spread_by="node")
        result_columns = ["class_id", "class_size", "n_links"]
        row_classes = salted_join(
            rows,
            node_classes.select("digest", *result_columns),
            "digest",
            spread_by="node",
        )
        return materialize(row_classes.select("doc_id", *result_columns))


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_classes` class, preserving all columns.

    Keeps the row with the lowest id, with nulls last. If that row is duplicated, one copy is kept.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        # Cores can use the regular threshold: link counts are not needed here, and all texts
        # linked to a pivot belong to the same class.
        _, nodes = _similarity_join(
            documents, config, config.least, block_bytes, scratch
        )
        min_key = F.min(F.struct(F.col("doc_id").isNull().alias("has_no_id"), *ROW_KEY))
        representatives = nodes.groupBy("label").agg(min_key.alias("first"))
        keys_to_keep = materialize(
            representatives.select([f"first.{name}" for name in ROW_KEY])
        )
    return limit_per_key(
        to_keyed_rows(documents).join(keys_to_keep, ROW_KEY, "left_semi"), 1
    ).select("row.*")


def _similarity_join(
    documents: DataFrame,
    config: SimilarityConfig,
    core_threshold: Fraction,
    block_bytes: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``digest``, and the nodes with ``n_links`` and a class ``label``.

    Nodes whose similarity to the same pivot is at least ``core_threshold`` are treated as linked
    to each other.
    """
    text = empty_if_null("text")
    # Materialize the rows so that the generated node ids stay stable across task retries.
    rows = scratch.materialize(
        documents.select(
            "doc_id",
            *row_key_columns(),
            F.md5(text).alias("digest"),
            F.greatest(F.octet_length(text), F.lit(_MIN_WEIGHT)).alias("weight"),
            chunked_udf(lambda: config.band_hashes, "array<bigint>")(text).alias(
                "bands"
            ),
        ).withColumn("node", F.monotonically_increasing_id())
    )
    nodes = scratch.materialize(
        rows.groupBy("digest", "text_key", "weight", "bands").agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.coalesce(F.min_by("id_key", "doc_id"), F.min("id_key")).alias("id_key"),
        )
    )
    candidates = scratch.materialize(_find_candidates(nodes, scratch))
    texts = documents.select(*row_key_columns(), text.alias("text")).join(
        candidates, ROW_KEY
    )
    texts = scratch.materialize(limit_per_key(texts, 1).drop(*ROW_KEY))
    members = scratch.materialize(_mark_cores(texts, config, core_threshold))
    tile_links = (
        texts.select("node", "copies", "bands", "text")
        .join(scratch.materialize(_assign_tiles(members, block_bytes, scratch)), "node")
        .groupBy("low_block", "high_block")
        .applyInArrow(
            lambda tile: _verify(tile, config), "node long, root long, links long"
        )
    )
    verified_links = scratch.materialize(tile_links.unionByName(_core_links(members)))
    edges = (
        verified_links.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    return rows, scratch.materialize(
        nodes.join(connected_components(edges, scratch), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            *("digest", "node", "doc_id", "copies", *ROW_KEY),
            F.coalesce("label", "node").alias("label"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )


def _find_candidates(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the nodes that have candidates, with their ``shared_bands`` and ``pivot``."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared_bands = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("home"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    # A node and its candidates usually have the same lowest candidate, so they share a pivot.
    node_groups = scratch.materialize(
        salted_join(node_bands, shared_bands, "band", spread_by="node")
        .groupBy("node")
        .agg(
            F.min("home").alias("home"),
            F.sum("holders").alias("typicality"),
            F.collect_list("band").alias("shared_bands"),
        )
    )
    pivot_node = F.max(F.struct("typicality", "node"))["node"]
    pivots = node_groups.groupBy("home").agg(pivot_node.alias("pivot"))
    return (
        salted_join(node_groups, pivots, "home", spread_by="node")
        .select("node", "pivot", "shared_bands")
        .join(nodes.select("node", "copies", "weight", "bands", *ROW_KEY), "node")
    )


def _mark_cores(
    texts: DataFrame, config: SimilarityConfig, least: Fraction
) -> DataFrame:
    """Flag nodes with similarity >= ``least`` to their pivot as ``in_core``, and drop the text."""

    def compare_to_pivot(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            counts = [
                (
                    len(np.intersect1d(ngrams, pivot_ngrams, assume_unique=True)),
                    len(ngrams) + len(pivot_ngrams),
                )
                for ngrams, pivot_ngrams in zip(*map(config.ngram_sets, batch))
            ]
            yield pa.array(
                _meets_jaccard_threshold(
                    least, *np.array(counts, np.int64).reshape(-1, 2).T
                )
            )

    pivots = texts.filter(F.col("node") == F.col("pivot")).select("pivot", "text")
    in_core = F.arrow_udf(compare_to_pivot, "boolean")("text", "pivot_text")
    return salted_join(
        texts, pivots.toDF("pivot", "pivot_text"), "pivot", spread_by="node"
    ).select(
        "node", "copies", "weight", "shared_bands", "pivot", in_core.alias("in_core")
    )


def _meets_jaccard_threshold(
    least: Fraction, overlaps: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    return overlaps * least.denominator >= (summed_sizes - overlaps) * least.numerator


def _core_links(members: DataFrame) -> DataFrame:
    """Return each core node with its pivot as ``root`` and its count of ``links`` in the core."""
    core_nodes = members.filter("in_core").select("node", "pivot", "copies")
    core_sizes = core_nodes.groupBy("pivot").agg(F.sum("copies").alias("total"))
    return salted_join(core_nodes, core_sizes, "pivot", spread_by="node").select(
        "node",
        F.col("pivot").alias("root"),
        (F.col("total") - F.col("copies")).alias("links"),
    )


def _assign_tiles(
    members: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per node and tile where the node has a candidate that is not in the same core.

    Each pivot's core and non-core nodes get separate ``family`` keys. Blocks never span families.
    """
    members = members.withColumn("family", F.xxhash64("pivot", "in_core"))
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    node_bands = scratch.materialize(
        salted_join(members, block_counts, "family", spread_by="node").select(
            "node", "family", "in_core", block, F.explode("shared_bands").alias("band")
        )
    )
    block_bands = node_bands.drop("node").distinct()
    partner_bands = block_bands.select("band", "family", "block").toDF(
        "band", "other_family", "partner"
    )
    # Filter by family first to avoid generating block pairs within the same core.
    block_pairs = (
        block_bands.join(partner_bands.drop("partner").distinct(), "band")
        .filter(~F.col("in_core") | (F.col("family") != F.col("other_family")))
        .join(partner_bands, ["band", "other_family"])
        .select("band", "block", "partner")
    )
    tile_key = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    assignments = node_bands.join(block_pairs, ["band", "block"]).withColumns(tile_key)
    return assignments.select("node", "block", *tile_key).distinct()


def _verify(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the link count and component root (lowest node id) of each linked node in a tile."""
    tile = tile.sort_by("node")
    node_ids, block_ids, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    is_candidate = np.zeros((len(node_ids), len(node_ids)), bool)
    for band in (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(node_ids), -1).T
    ):
        is_candidate |= band[:, None] == band
    # Pairs within a block are only verified in the tile that pairs the block with itself.
    order_key = node_ids if tile["low_block"][0] == tile["high_block"][0] else block_ids
    left, right = np.nonzero(is_candidate & (order_key[:, None] < order_key))

    sizes, overlaps = _count_ngram_overlaps(tile["text"].combine_chunks(), config)
    pair_overlaps = overlaps[np.minimum(left, right), np.maximum(left, right)].astype(
        np.int64
    )
    is_link = _meets_jaccard_threshold(
        config.least, pair_overlaps, sizes[left] + sizes[right]
    )
    src = np.concatenate([left[is_link], right[is_link]])
    dst = np.concatenate([right[is_link], left[is_link]])

    link_counts = np.bincount(src, copies[dst], len(node_ids)).astype(np.int64)
    root = np.arange(len(node_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    return pa.table(
        {"node": node_ids, "root": node_ids[root], "links": link_counts}
    ).filter(link_counts > 0)


def _count_ngram_overlaps(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count and a matrix of pairwise intersection sizes.

    Only the entries above the diagonal are valid.
    """
    chunk_ngrams = [config.ngrams(texts[chunk]) for chunk in chunk_slices(texts)]
    ngrams, counts = map(np.concatenate, zip(*chunk_ngrams))
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_ids = parent_indices(counts)[order]
    distinct_idx = run_starts(ngrams, text_ids)
    ngrams = ngrams[distinct_idx]
    text_ids = text_ids[distinct_idx]
    starts = run_starts(ngrams)
    doc_freq = np.diff(starts, append=len(ngrams))

    overlaps = np.zeros((len(texts), len(texts)), np.int32)
    frequent_idx = np.flatnonzero(doc_freq > _COMMON_NGRAM_THRESHOLD)
    for batch_start in range(0, len(frequent_idx), _COLUMN_BATCH_SIZE):
        columns = frequent_idx[batch_start : batch_start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(texts), len(columns)), np.float32)
        incidence[
            text_ids[concat_ranges(starts[columns], doc_freq[columns])],
            parent_indices(doc_freq[columns]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    is_rare = doc_freq <= _COMMON_NGRAM_THRESHOLD
    left = concat_ranges(starts[is_rare], doc_freq[is_rare] - 1)
    right = np.repeat((starts + doc_freq - 1)[is_rare], doc_freq[is_rare] - 1)
    while len(left):
        np.add.at(
            overlaps.ravel(), text_ids[left] * len(texts) + text_ids[right], np.int32(1)
        )
        left, right = left[right - 1 > left], right[right - 1 > left] - 1
    return np.bincount(text_ids), overlaps
