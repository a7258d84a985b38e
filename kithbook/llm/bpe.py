"""Byte-level BPE using a SentencePiece model built directly from a ranks file.

SentencePiece repeatedly merges the adjacent pair whose combined piece has the highest score.
Mapping each byte to one character and scoring each piece by its negative rank makes this
equivalent to byte-level BPE. No training is needed.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from kithbook.llm.batches import (
    ArrayFunction,
    to_byte_buffer,
    chunked_udf,
    chunk_slices,
    from_byte_buffer,
)
from kithbook.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    ID_BYTES,
    ID_TYPE,
    SPLIT_PATTERN,
    encode_by_segments,
    from_piece,
    to_piece,
)

# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


def read_ranks(path: str | os.PathLike) -> list[bytes]:
    """Read a file with one base64 token and rank per line, and return the tokens in rank order."""
    lines = (line.split(b" ") for line in Path(path).read_bytes().splitlines() if line)
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    tokens = [token for _, token in ranked if token]
    if [rank for rank, token in ranked if token] != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(f"{path} lacks a token for some byte")
    return tokens


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece ``ModelProto`` with ranks as token ids and no normalisation.

    The format requires an unknown piece. It is appended last and is never emitted.
    """
    pieces = [
        (to_piece(token), -float(rank), _NORMAL_PIECE)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(("\N{REPLACEMENT CHARACTER}", 0.0, _UNKNOWN_PIECE))
    trainer_spec = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(pieces))
    # Disable fields 3 to 5, which add a leading space, collapse whitespace and escape it.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    entries = (
        _encode_field(
            1,
            _encode_field(1, piece.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


class BytePairCodec:
    """BPE encoder and decoder for columns. The ranks file is read once and broadcast.

    Both operations process whole values of any length row by row and treat nulls as empty.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | os.PathLike):
        self._model = spark.sparkContext.broadcast(
            serialize_model(read_ranks(ranks_path))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Special token strings are treated as ordinary text."""
        encode_udf = chunked_udf(
            lambda: _make_encoder(self._model.value), "binary", ENCODING_CHUNK_BYTES
        )
        return encode_udf(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Out-of-vocabulary ids raise an error."""
        return chunked_udf(lambda: _make_decoder(self._model.value), "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode then decode text, returning a struct of token ``ids`` and ``decoded`` bytes.

        This uses one Python worker per task, whereas separate encode and decode calls use two.
        """

        def make_round_trip() -> ArrayFunction:
            encode = _make_encoder(self._model.value)
            decode = _make_decoder(self._model.value)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                decoded = pa.concat_arrays(
                    [decode(ids[chunk]) for chunk in chunk_slices(ids)]
                )
                return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

            return encode_and_decode

        return_type = "struct<ids: binary, decoded: binary>"
        return chunked_udf(make_round_trip, return_type, ENCODING_CHUNK_BYTES)(text)


def _make_encoder(model: bytes) -> ArrayFunction:
    processor = SentencePieceProcessor(model_proto=model)
    split = regex.compile(SPLIT_PATTERN).findall

    def encode(segments: list[str]) -> Iterator[list[int]]:
        pre_tokens = [split(segment) for segment in segments]
        pieces = [
            to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        encoded = iter(processor.encode(pieces, num_threads=1))
        return (
            list(chain.from_iterable(islice(encoded, len(segment_tokens))))
            for segment_tokens in pre_tokens
        )

    return partial(encode_by_segments, encode)


def _make_decoder(model: bytes) -> ArrayFunction:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    tokens = pa.array([from_piece(piece) for piece in pieces], pa.binary())

    def decode(ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(ids)
        decoded, token_offsets = to_byte_buffer(tokens.take(data.view(ID_TYPE)))
        return from_byte_buffer(decoded, token_offsets[offsets // ID_BYTES])

    return decode
