"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
LABEL_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)

_SYLLABLES = "ka lo mi ren tu vas el or pi zu dé ñe".split()
_FUNCTION_WORDS = "the of and to in is".split()

# Column names that the operators use internally.
CLASHING_NAMES = """
row ids start length lot number offset sequence_id id_key text_key bytes spans group node label
digest bands host path page position neighbours _slice score result rules removed turn pivot count
""".split()


def generate_text(num_words, seed):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "a a a a",
    "x\ty\rz\x0bw\x0cv\x1cu\x00t",
    "naïve  café \u00a0 spaces\u2003 \u3000 end \n it's 12 345!\r\n",
    "😀 emoji 😀 and 漢字かな混じり文 <|endoftext|> too",
    "same line\nsame line\n \n \nsame line \nsame line",
    "z" * 5_000,
    generate_text(40_000, seed=99),
]

# The edge-case texts, plus null IDs, a duplicate row, one ID with two texts, and int64 min/max IDs.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS, 1_000),
    (None, generate_text(80, seed=90)),
    (None, generate_text(80, seed=91)),
    (None, None),
    (2_000, generate_text(80, seed=92)),
    (2_000, generate_text(80, seed=92)),
    (2_001, generate_text(80, seed=93)),
    (2_001, generate_text(80, seed=94)),
    (-(2**63), generate_text(80, seed=95)),
    (2**63 - 1, generate_text(80, seed=96)),
]


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(_to_arrow_table(rows, schema)).coalesce(3)


def add_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def write_corpus(corpus_dir, documents, labels=()):
    """Write a corpus directory and return its path. Columns missing from the rows read as null."""
    pq.write_table(
        _to_arrow_table(documents, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(_to_arrow_table(labels, LABEL_SCHEMA), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
