"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages that are adjacent when sorted by host and path nearly always share a template. Each page's
lines are aligned with those of its neighbours, and shared lines are removed. The remaining lines
also locate the article, so page-specific text outside it, such as reader comments, is removed too.
Ads and menus that vary between pages are detected from their markup.

Pages are parsed once and shuffled once, in compressed form. Neighbours exchange only line hashes,
and large hosts are distributed across many tasks.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithbook.llm.alignment import longest_common_subsequence
from kithbook.llm.batches import ArrayFunction, chunked_udf
from kithbook.llm.html_lines import Line, parse_lines
from kithbook.llm.neighbours import with_neighbours

NEIGHBOURS_PER_SIDE = 2
# Minimum number of neighbours that must share a line to remove it from an article element.
MIN_VOTES_IN_ARTICLE = 4

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)([^#]*)"
_PARSED_PAGE_TYPE = pa.struct(
    [("hashes", pa.list_(pa.int64())), ("lines", pa.binary())]
)


def extract_main_text(
    pages: DataFrame, neighbours_per_side: int = NEIGHBOURS_PER_SIDE
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with blocks joined by a space.

    Each page is compared with up to ``neighbours_per_side`` same-host pages before and after it.
    Pages with no such neighbour or a null URL are extracted from markup alone. Duplicate pages and
    rows do not remove each other's content. Null or empty HTML yields empty text. Ties on URL are
    broken by id, and other columns are ignored.
    """
    host, path, query = (
        F.regexp_extract("url", _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.nullif(F.lower(host), F.lit(""))
    page = chunked_udf(
        _make_page_parser, "struct<hashes: array<bigint>, lines: binary>"
    )("html")
    pages_with_neighbours = with_neighbours(
        pages.select(
            "page_id", "url", host.alias("host"), path.alias("path"), page.alias("page")
        ),
        order=["host", "path", query, "page_id"],
        shown=F.struct("host", "path", "page.hashes"),
        offsets=[
            offset
            for offset in range(-neighbours_per_side, neighbours_per_side + 1)
            if offset
        ],
    )

    def to_comparison_struct(neighbour: Column) -> Column:
        has_same_path = neighbour["path"] == F.col("path")
        return F.struct(
            neighbour["hashes"].alias("hashes"), has_same_path.alias("has_same_path")
        )

    same_host_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["host"] == F.col("host")
    )
    text = F.arrow_udf(_extract_text_batches, "string")(
        "page", F.transform(same_host_neighbours, to_comparison_struct)
    )
    return pages_with_neighbours.select("page_id", "url", text.alias("text"))


def hash_lines(lines: Sequence[Line]) -> list[int]:
    """Hash each line, then append a hash of the first line's markup as a template fingerprint."""
    opening_markup = [f"<{line.tag} {line.kind}>" for line in lines[:1]]
    texts = [line.text for line in lines] + opening_markup
    return [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text in texts]


def extract_article_text(
    lines: Sequence[Line], neighbours: Sequence[tuple[Sequence[int], bool]]
) -> str:
    """Extract a page's article text, given each neighbour's line hashes and same-path flag.

    Lines shared by at least half the neighbours are ignored when locating the article. Within it,
    a line is removed only if all neighbours share it, since two articles may share a sentence.
    Duplicate pages and neighbours with a different template (nothing shared) do not vote.
    """
    content_indices = [i for i, line in enumerate(lines) if not line.is_furniture]
    if not content_indices:
        return ""
    hashes, votes, num_voters = hash_lines(lines), Counter(), 0
    for neighbour_hashes, has_same_path in neighbours:
        shared_indices = set(longest_common_subsequence(hashes, neighbour_hashes))
        if shared_indices and not _is_same_article(
            lines, content_indices, shared_indices, has_same_path
        ):
            votes.update(shared_indices)
            num_voters += 1
    candidate_indices = [
        i for i in content_indices if 2 * votes[i] < max(num_voters, 1)
    ]
    region = _find_article_region(lines, candidate_indices or content_indices)

    def is_template(i: int) -> bool:
        return votes[i] >= max(
            num_voters, MIN_VOTES_IN_ARTICLE if lines[i].article else 1
        )

    return " ".join(
        lines[i].text for i in content_indices if i in region and not is_template(i)
    )


def _is_same_article(
    lines: Sequence[Line],
    content_indices: list[int],
    shared_indices: set[int],
    has_same_path: bool,
) -> bool:
    """Check whether a neighbour duplicates the article and so cannot help detect the template."""
    article_indices = [i for i in content_indices if lines[i].article]
    longest_index = max(
        article_indices or content_indices, key=lambda i: len(lines[i].text)
    )
    has_same_start = bool(article_indices) and article_indices[0] in shared_indices
    return shared_indices.issuperset(content_indices) or (
        longest_index in shared_indices and (has_same_path or has_same_start)
    )


def _find_article_region(lines: Sequence[Line], candidate_indices: list[int]) -> range:
    """Find the article element containing the body, or the smallest block with body and headline.

    The body is the first block kind after the headline with a substantial share of page-specific
    text. Without a headline, the body's block is expanded until it reaches template lines.
    """
    headings = [
        i for tag in ("h1", "h2") for i in candidate_indices if lines[i].tag == tag
    ]
    headline = headings[0] if headings else -1
    if not headings:
        candidate_indices = [
            i for i in candidate_indices if lines[i].article
        ] or candidate_indices
    chars_by_kind = Counter()
    for i in candidate_indices:
        chars_by_kind[lines[i].kind] += len(lines[i].text) * (i > headline)
    min_chars = max(chars_by_kind.values()) / 4
    body_start = next(
        (
            i
            for i in candidate_indices
            if i > headline and chars_by_kind[lines[i].kind] >= min_chars
        ),
        candidate_indices[0],
    )

    article_id = (headings and lines[headline].article) or lines[body_start].article
    if article_id:
        article_indices = [
            i for i, line in enumerate(lines) if line.article == article_id
        ]
        return range(article_indices[0], article_indices[-1] + 1)
    core_indices = [
        *headings[:1],
        *(i for i in candidate_indices if lines[i].kind == lines[body_start].kind),
    ]
    start, end = min(core_indices), max(core_indices) + 1
    depth = min((line.depth for line in lines[start + 1 : end]), default=0)
    expansion_indices = set() if headings else set(candidate_indices)
    while start > candidate_indices[0] and (
        lines[start].depth >= depth or start - 1 in expansion_indices
    ):
        start -= 1
    while end <= candidate_indices[-1] and (
        lines[end].depth >= depth or end in expansion_indices
    ):
        end += 1
    return range(start, end)


def _make_page_parser() -> ArrayFunction:
    compress = zstandard.ZstdCompressor().compress

    def parse(html: str | None) -> tuple[list[int], bytes]:
        lines = parse_lines(html)
        return hash_lines(lines), compress(
            json.dumps(lines, ensure_ascii=False).encode()
        )

    return lambda pages: pa.array(
        [parse(html) for html in pages.to_pylist()], _PARSED_PAGE_TYPE
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    decompress = zstandard.ZstdDecompressor().decompress

    def extract(compressed_lines: pa.Scalar, page_neighbours: pa.Scalar) -> str:
        lines = [
            Line(*fields) for fields in json.loads(decompress(compressed_lines.as_py()))
        ]
        return extract_article_text(
            lines, [tuple(neighbour.values()) for neighbour in page_neighbours.as_py()]
        )

    for pages, neighbours in batches:
        yield pa.array(map(extract, pages.field("lines"), neighbours), pa.string())
