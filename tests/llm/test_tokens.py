import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kithbook.llm.bpe import BytePairCodec, read_ranks
from kithbook.llm.corpus import read_documents
from kithbook.llm.queries import encoding_digests
from kithbook.llm.tokens import SPLIT_PATTERN, load_tokenizer, vocabulary_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, add_clashing_columns, create_df
from tests.support import collect_row_counts, collect_rows


def _generate_random_texts():
    """Generate texts mixing all whitespace characters with the split pattern's token classes."""
    rng = random.Random(0)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = "ab 's 'll ' 12 ٣ é è © !? 漢 😀 \u0301 \u200b <|endoftext|>".split()
    parts = [*whitespace, *" " * 12, *fragments]
    return [(n, "".join(rng.choices(parts, k=n % 40))) for n in range(1_500)]


ROWS = EDGE_CASE_DOCUMENTS + _generate_random_texts()


def _tiktoken(name):
    ranks = {
        token: rank for rank, token in enumerate(read_ranks(vocabulary_file(name)))
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_and_round_trips(spark, name):
    codec = BytePairCodec(spark, vocabulary_file(name))
    reference = _tiktoken(name)
    vocab_text = "\n".join(
        t.decode(errors="ignore") for t in read_ranks(vocabulary_file(name))
    )
    rows = [*ROWS, (0, vocab_text)]
    encoded_df = add_clashing_columns(create_df(spark, rows)).select(
        "text", codec.encode("text").alias("ids")
    )
    results = collect_rows(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(results) == len(rows)
    for text, ids, decoded in results:
        assert _unpack_token_ids(ids) == reference.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_loaded_tokenizer_matches_huggingface(spark, name):
    reference = Tokenizer.from_file(str(vocabulary_file(name)))
    encode = load_tokenizer(spark, vocabulary_file(name))
    for text, ids in collect_rows(
        create_df(spark, ROWS).select("text", encode(F.col("text")))
    ):
        assert (
            _unpack_token_ids(ids)
            == reference.encode(text or "", add_special_tokens=False).ids
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_codec_handles_empty_and_null_input(spark, rows):
    codec = BytePairCodec(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    decoded_df = create_df(spark, rows).select(codec.decode(codec.encode("text")))
    assert collect_rows(decoded_df) == [(b"",)] * len(rows)
    round_trip_df = create_df(spark, rows).select(codec.round_trip("text"))
    assert collect_rows(round_trip_df) == [({"ids": b"", "decoded": b""},)] * len(rows)


def test_rejects_non_contiguous_ranks(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="count up"):
        read_ranks(tmp_path / "ranks")


def test_sample_digests_match_tiktoken(spark, sample):
    encode = _tiktoken("byte_bpe_50k.tiktoken").encode_ordinary
    expected = Counter()
    for doc_id, text in collect_rows(read_documents(spark, sample), "doc_id", "text"):
        ids = np.array(encode(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected[doc_id, len(ids), *digests] += 1
    assert collect_row_counts(encoding_digests(spark, sample)) == expected
