"""Extract the main text of web pages by removing per-host boilerplate.

The words of a host's pages are concatenated, and a suffix array finds long n-grams repeated across distinct
pages. Boilerplate spans are removed and unique spans are kept. Repetition alone would keep comments and the
menu of a single-page host, and would remove quoted passages from articles. Extraction is therefore limited to
the article element: the one identified by the markup, or else the one containing the page's unique words.

Large hosts are split into shards with one suffix array each, which gives the same result as a single array.
An n-gram that occurs on a given fraction of a host's pages must reach that fraction in at least one shard,
which emits it as a candidate. Every shard then counts the pages containing each candidate, and the thresholds
are applied to the per-host totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    trim,
    xxhash64,
)

from aerolag.llm.corpus import read_table, sanitize_text
from aerolag.llm.html_blocks import Outline, Zone, parse_outline
from aerolag.llm.suffixes import find_repeated_windows
from aerolag.llm.words import as_list, lengths_to_bounds, ngram_hashes, split_words
from aerolag.llm.workers import map_column
from aerolag.operators.joins import measure_and_broadcast
from aerolag.sources.scratch import materialize

SHARD_PAGES = 512
SHARD_HTML_BYTES = 2**24

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_SHARD_KEY = ("host", "shard")


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a repeated span of at least ``min_words`` words as boilerplate.

    If the article cannot be distinguished from the rest of the page, a span must occur on ``common_share``
    of the host's pages, and on at least two. Repeats inside an article are more likely quotes or duplicates,
    so there a span must occur on ``template_share`` of the pages, and on at least ``template_pages`` if the
    markup identifies the article. A page that would be left with no unique span is treated as a duplicate
    and keeps its text. Only pages with visible text count towards these fractions.
    """

    min_words: int = 8
    common_share: float = 0.02
    template_share: float = 0.8
    template_pages: int = 5

    def common(self, host_pages: int) -> int:
        return max(2, math.ceil(self.common_share * host_pages))

    def template(self, host_pages: int) -> int:
        return max(self.common(host_pages), math.ceil(self.template_share * host_pages))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (one block per line) and ``n_chars`` for each page.

    ``n_repeated_words`` counts visible words in n-grams that are common on the host, whether removed or not.
    Null or empty HTML yields empty text. Pages without a host are grouped as one host. Rows with the same id
    and url count as one page, but each gets an output row. Empty input returns an empty result.
    """
    with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html"),
        coalesce(regexp_extract(lower(trim("url")), _HOST_PATTERN, 1), lit("")).alias(
            "host"
        ),
        xxhash64("page_id", "url").alias("page"),
    )
    host_pages = count_distinct("page")
    n_shards = ceil(
        greatest(
            host_pages / shard_pages, F.sum(octet_length("html")) / SHARD_HTML_BYTES
        )
    )
    hosts = measure_and_broadcast(
        materialize(
            with_host.groupBy("host").agg(
                host_pages.alias("host_pages"), n_shards.alias("shards")
            )
        )
    )

    parsed = map_column(
        with_host,
        "html",
        _parse_pages,
        "blocks binary, zones binary, titles binary, containers binary",
    )
    # All three steps below reuse this shuffle.
    sharded = (
        parsed.join(hosts, "host")
        .withColumn("shard", pmod("page", "shards"))
        .repartition(*_SHARD_KEY)
    )

    def replicate_to_shards(ngrams: DataFrame) -> DataFrame:
        return ngrams.join(hosts.select("host", "shards"), "host").withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )

    def find_candidates(key: tuple, rows: pa.Table) -> pa.Table:
        ngrams = _Shard(rows, rule).nominees()
        return pa.table({"host": pa.repeat(key[0], len(ngrams)), "run": ngrams})

    def count_pages(key: tuple, rows: pa.Table, candidates: pa.Table) -> pa.Table:
        """Count the shard's pages per candidate. A null ``run`` holds the count of pages with visible text."""
        shard = _Shard(rows, rule)
        counts = (
            shard.pages_with(candidates["run"])
            if len(candidates)
            else np.zeros(0, np.int64)
        )
        counts = np.append(counts, shard.text_pages)
        ngrams = pa.chunked_array([*candidates["run"].chunks, pa.nulls(1, pa.int64())])
        return pa.table(
            {"host": pa.repeat(key[0], len(ngrams)), "run": ngrams, "pages": counts}
        ).filter(counts > 0)

    def extract_shard_text(rows: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        text_pages = pc.sum(
            ngram_counts["pages"].filter(ngram_counts["run"].is_null()), min_count=0
        ).as_py()
        ngram_counts = ngram_counts.filter(ngram_counts["run"].is_valid())
        texts, n_repeated_words = _Shard(rows, rule).main_texts(
            ngram_counts["run"], ngram_counts["pages"].to_numpy(), text_pages
        )
        result = rows.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        return result.append_column(
            "n_repeated_words", pa.array(n_repeated_words, pa.int64())
        )

    by_shard = sharded.groupBy(*_SHARD_KEY)
    shard_candidates = replicate_to_shards(
        by_shard.applyInArrow(find_candidates, "host string, run long").distinct()
    )
    shard_counts = by_shard.cogroup(shard_candidates.groupBy(*_SHARD_KEY)).applyInArrow(
        count_pages, "host string, run long, pages long"
    )
    totals = replicate_to_shards(
        shard_counts.groupBy("host", "run").agg(F.sum("pages").alias("pages"))
    )
    schema = "page_id long, url string, text string, n_repeated_words long"
    extracted = by_shard.cogroup(totals.groupBy(*_SHARD_KEY)).applyInArrow(
        extract_shard_text, schema
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_repeated_words")


def _parse_pages(pages: pa.Array) -> list[list[bytes]]:
    """Parse and serialize page outlines. Blocks are stored as zstd lines, which far outperforms shuffle compression."""
    compress = zstandard.ZstdCompressor().compress
    outlines = [parse_outline(html) for html in as_list(pages)]
    return [
        [compress("\n".join(outline.blocks).encode()) for outline in outlines],
        [bytes(outline.zones) for outline in outlines],
        [np.array(outline.titles, np.int32).tobytes() for outline in outlines],
        [np.array(outline.containers, np.int32).tobytes() for outline in outlines],
    ]


class _Shard:
    """The concatenated words of one shard of a host's pages."""

    def __init__(self, rows: pa.Table, rule: BoilerplateRule) -> None:
        self._rows, self._rule = rows, rule
        self._texts = list(
            map(zstandard.ZstdDecompressor().decompress, as_list(rows["blocks"]))
        )
        words = split_words(pa.array(self._texts, pa.large_binary()))
        self._words = words.hashes()
        self._bounds = words.bounds
        ngrams, self._run_starts = ngram_hashes(
            self._words, self._bounds, rule.min_words
        )
        self._runs = ngrams.view(np.int64)
        self.text_pages = pc.count_distinct(
            rows["page"].filter(np.diff(self._bounds) > 0)
        ).as_py()

    def nominees(self) -> np.ndarray:
        """Return candidate n-grams whose page fraction in this shard meets the host's boilerplate threshold."""
        if not self.text_pages:
            return self._runs
        # The number of pages with text in other shards is not known yet, so use a lower bound on the fraction.
        blank_pages = pc.count_distinct(self._rows["page"]).as_py() - self.text_pages
        min_fraction = max(
            self._rule.common_share,
            2 / (pc.max(self._rows["host_pages"]).as_py() - blank_pages),
        )
        min_pages = max(1, math.ceil(round(min_fraction * self.text_pages, 9)))
        starts = find_repeated_windows(
            self._words, self._bounds, self._rule.min_words, min_pages
        )
        return self._runs[np.searchsorted(self._run_starts, starts)]

    def pages_with(self, ngrams: pa.ChunkedArray) -> np.ndarray:
        """Count the distinct pages containing each of ``ngrams``."""
        starts, ngram_ids = self._find(ngrams)
        _, pages = np.unique(self._rows["page"].to_numpy(), return_inverse=True)
        page_ngram_keys = np.unique(
            pages[np.searchsorted(self._bounds, starts, "right") - 1] * len(ngrams)
            + ngram_ids
        )
        return np.bincount(page_ngram_keys % len(ngrams), minlength=len(ngrams))

    def main_texts(
        self, ngrams: pa.ChunkedArray, pages: np.ndarray, text_pages: int
    ) -> tuple[list[str], np.ndarray]:
        """Return each row's main text and repeated word count.

        ``pages`` holds the number of pages containing each of ``ngrams``, out of the host's ``text_pages``.
        """
        starts, ngram_ids = self._find(ngrams)
        support = np.zeros(len(self._words), np.int64)
        for offset in range(self._rule.min_words):
            support[starts + offset] = np.maximum(
                support[starts + offset], pages[ngram_ids]
            )
        page_spans = zip(self._outlines(), pairwise(self._bounds.tolist()), strict=True)
        texts = [
            self._main_text(outline, support[start:end], text_pages)
            for outline, (start, end) in page_spans
        ]
        return texts, np.diff(
            lengths_to_bounds(support >= self._rule.common(text_pages))[self._bounds]
        )

    def _find(self, ngrams: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        ngram_ids = (
            pc.index_in(self._runs, ngrams.combine_chunks()).fill_null(-1).to_numpy()
        )
        return self._run_starts[ngram_ids >= 0], ngram_ids[ngram_ids >= 0]

    def _outlines(self) -> Iterator[Outline]:
        columns = (
            as_list(self._rows[name]) for name in ("zones", "titles", "containers")
        )
        for text, zones, titles, containers in zip(self._texts, *columns, strict=True):
            spans = np.frombuffer(containers, np.int32).reshape(-1, 2).tolist()
            yield Outline(
                text.decode().split("\n"),
                list(zones),
                np.frombuffer(titles, np.int32).tolist(),
                spans,
            )

    def _main_text(self, page: Outline, support: np.ndarray, text_pages: int) -> str:
        """Join the article's unique spans. ``support`` is the highest page count among each word's n-grams."""
        zone = max(page.zones, default=Zone.FURNITURE)
        if zone == Zone.FURNITURE:
            return ""
        rule = self._rule
        bounds = lengths_to_bounds([block.count(" ") + 1 for block in page.blocks])
        selected = [i for i, block_zone in enumerate(page.zones) if block_zone == zone]
        thresholds = [rule.common(text_pages), rule.template(text_pages)]
        if zone != Zone.UNMARKED:
            thresholds = [max(*thresholds, rule.template_pages)]
        else:
            in_zone = np.array(page.zones) == zone
            word_counts = (
                np.diff(lengths_to_bounds(support < threshold)[bounds]) * in_zone
                for threshold in (*thresholds, math.inf)
            )
            unique_word_counts = next(
                (counts for counts in word_counts if counts.sum() >= rule.min_words),
                in_zone,
            )
            article = _find_article_blocks(page, unique_word_counts)
            if not all(i in article for i in selected):
                selected, thresholds = [
                    i for i in selected if i in article
                ], thresholds[1:]

        for is_boilerplate in (
            support >= threshold
            for threshold in thresholds
            if support.max() >= threshold
        ):
            cleaned_blocks = [
                _strip_boilerplate(
                    page.blocks[i],
                    is_boilerplate[bounds[i] : bounds[i + 1]],
                    rule.min_words,
                )
                for i in selected
            ]
            if sum(len(block.split()) for block in cleaned_blocks) >= rule.min_words:
                return "\n".join(filter(None, cleaned_blocks))
        return "\n".join(page.blocks[i] for i in selected)


def _find_article_blocks(page: Outline, unique_word_counts: np.ndarray) -> range:
    """Return the block range of the innermost element with the page's unique title and a third of its unique words.

    If there is no such title, the element must contain at least 80% of the unique words.
    """
    prefix_sums = lengths_to_bounds(unique_word_counts)
    title_idx = next((i for i in page.titles if unique_word_counts[i]), None)
    min_unique_words = prefix_sums[-1] * (0.8 if title_idx is None else 1 / 3)
    for start, end in page.containers:
        if prefix_sums[end] - prefix_sums[start] >= min_unique_words and (
            title_idx is None or start <= title_idx < end
        ):
            return range(start, end)
    return range(len(page.blocks))


def _strip_boilerplate(block: str, is_boilerplate: np.ndarray, min_words: int) -> str:
    """Remove boilerplate and short leftover spans, such as dates, only if most of the block is boilerplate."""
    if 2 * np.count_nonzero(is_boilerplate) <= len(is_boilerplate):
        return block
    flagged_words = zip(is_boilerplate.tolist(), block.split(" "), strict=True)
    spans = (
        [word for _, word in span]
        for is_flagged, span in groupby(flagged_words, lambda pair: pair[0])
        if not is_flagged
    )
    return " ".join(word for span in spans if len(span) >= min_words for word in span)
