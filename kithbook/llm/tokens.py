"""Token id columns and fast corpus tokenization that deduplicates words before encoding.

A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers, which
training code can read with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kithbook.llm.batches import (
    ArrayFunction,
    to_byte_buffer,
    chunked_udf,
    chunk_slices,
    from_byte_buffer,
    lengths_to_offsets,
)

ID_TYPE = "<u4"
ID_BYTES = 4
# Larger chunks have a lower fraction of distinct words, so deduplication saves more work.
ENCODING_CHUNK_BYTES = 12 * 2**20
_BYTES_PER_CALL = 2**15
_LONG_SEGMENT_THRESHOLD = 256

# Pre-tokenization pattern. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encode = Callable[[list[str]], Iterable[Sequence[int]]]


def _byte_characters() -> str:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    fallback_chars = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    )


BYTE_CHARACTERS = _byte_characters()
_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}


def to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARACTERS)


def from_piece(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def vocabulary_file(name: str) -> Path:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


def pack_ids(id_lists: Iterable[Sequence[int]]) -> pa.Array:
    id_lists = list(id_lists)
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return from_byte_buffer(
        ids, ID_BYTES * lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    )


def encode_by_segments(encode: Encode, texts: pa.Array) -> pa.Array:
    """Tokenize texts with a byte-level BPE, passing each distinct segment to ``encode`` once.

    A segment starts at each space that follows a non-whitespace character. No pre-token of the
    standard split pattern crosses such a boundary, so a text's ids are its segments' ids concatenated.
    """
    data, offsets = to_byte_buffer(texts)
    boundaries = _segment_bounds(data, offsets)
    segments = from_byte_buffer(data, boundaries).view(pa.string()).dictionary_encode()
    ids, id_offsets = to_byte_buffer(
        _encode_each(encode, segments.dictionary).take(segments.indices)
    )
    return from_byte_buffer(ids, id_offsets[np.searchsorted(boundaries, offsets)])


def _encode_each(encode: Encode, texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    chunks = [
        pack_ids(encode(_as_list(texts[rows])))
        for rows in chunk_slices(texts, _BYTES_PER_CALL)
    ]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _segment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_follow_whitespace = np.isin(data[spaces - 2], (0x80, 0x81, 0x9A, 0xC2))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(data[spaces - 1] > ord(" ")) & ~may_follow_whitespace]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def load_tokenizer(
    spark: SparkSession, path: str | os.PathLike
) -> Callable[[Column], Column]:
    """Load a ``tokenizers`` JSON file and return a UDF that encodes text as token ids.

    No special tokens are added, and null text yields no ids. The file is read on the driver and
    broadcast.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, _extract_standard_bpe_ranks(json.loads(tokenizer_json)))
    )
    return chunked_udf(
        lambda: _make_encoder(*broadcast.value), "binary", ENCODING_CHUNK_BYTES
    )


def _make_encoder(tokenizer_json: str, ranks: dict[bytes, int] | None) -> ArrayFunction:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if ranks is None:
        return partial(_encode_each, partial(map, encode))

    # For ordinary words, tiktoken produces the same ids four times as fast.
    fast_encode = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    added_patterns = (
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    needs_fallback = re.compile(
        "|".join([f"^.{{{_LONG_SEGMENT_THRESHOLD}}}", *added_patterns]), re.DOTALL
    ).search
    return partial(
        encode_by_segments,
        lambda segments: [
            encode(segment) if needs_fallback(segment) else fast_encode(segment)
            for segment in segments
        ],
    )


def _extract_standard_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the token ranks of a standard byte-level BPE, or None for any other tokenizer.

    The tokenizer must use the standard split pattern, and its ids must increase in merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_bpe = (
        config["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    if not is_standard_bpe:
        return None
    vocab = model["vocab"]
    merged_pieces = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    pieces = [*BYTE_CHARACTERS, *merged_pieces]
    if not vocab.keys() >= set(pieces) or merged_pieces != sorted(
        merged_pieces, key=vocab.get
    ):
        return None
    return {from_piece(piece): vocab[piece] for piece in pieces}
