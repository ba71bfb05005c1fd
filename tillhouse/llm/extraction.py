"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

The token streams of a host's pages are concatenated and indexed with a suffix array. Adjacent suffixes with a common
prefix identify a repeated n-gram, and an n-gram found on a large fraction of the distinct pages is boilerplate.
Blocks covered by such n-grams are removed and unique text is kept. Frequencies are computed for the whole host and for
each sub-scope (language, section and template), since a small group of pages can have its own boilerplate.

Large hosts use one suffix array per shard. The shards first emit every candidate n-gram that could be frequent across
the host, then count the candidates exactly, so that all shards filter on the same host-level totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    percentile,
    pmod,
    regexp_extract,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.quoting import named
from tillhouse.llm.frames import make_text_udf, with_struct_fields
from tillhouse.llm.html_blocks import PageBlocks, page_blocks
from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tillhouse.llm.suffixes import suffix_array
from tillhouse.llm.words import Words, splitmix64
from tillhouse.operators.joins import Lookup
from tillhouse.sources.tables import as_struct

NGRAM_WORDS = 8
SHARD_BYTES = 4 * 1024 * 1024
# Page sizes are clamped to this range when sharding, so a shard has neither too many pages nor too few to compare.
_SMALL_PAGE_BYTES = 8 * 1024
_LARGE_PAGE_BYTES = 128 * 1024
# A block is boilerplate if repeated n-grams cover at least this fraction of its words.
_COVERAGE_THRESHOLD = 0.8
_BYLINE_WORDS = 100
_PAGES_PER_LAYOUT = 5
_SHARD_KEYS = ("host", "shard")
_SECTION_PATTERN = r"^\s*(?:[^/?#]*//)?+[^/?#]*/([^/?#]*)/"
_HOST_SCOPE = 0
# Minimum page count for boilerplate within a sub-scope, since a few pages in a section may legitimately share text.
_PAGES_PER_PART = 10
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)


class BoilerplateThreshold(NamedTuple):
    """Minimum number (``pages``) and fraction (``share``) of pages an n-gram must appear on to be boilerplate."""

    pages: int
    share: float


# Articles often quote or share passages, so text inside an article needs a much higher frequency to be removed.
PAGE_THRESHOLD = BoilerplateThreshold(pages=2, share=0.4)
ARTICLE_THRESHOLD = BoilerplateThreshold(pages=5, share=0.8)


class _Shard:
    """A subset of one host's pages, including all of their duplicates."""

    def __init__(self, pages: pa.Table):
        block_lists = pages["texts"].combine_chunks()
        self.pages = pages
        self.blocks = block_lists.flatten()
        self.distances = RaggedArray.from_arrow(pages["distances"])
        # Pages with identical text are duplicates under different URLs and are not evidence of boilerplate.
        self._versions = (
            pc.binary_join(block_lists, "\n").dictionary_encode().indices.to_numpy()
        )

    def scopes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the key, non-empty page indices and deduplicated page indices of each n-gram counting scope."""
        scopes = RaggedArray.from_arrow(self.pages["scopes"])
        scopes = scopes.where(self.distances.lengths[scopes.owners()] > 0)
        page_indices = scopes.owners()
        for scope in np.unique(scopes.values):
            scope_pages = page_indices[scopes.values == scope]
            yield scope, scope_pages, scope_pages[
                np.unique(self._versions[scope_pages], return_index=True)[1]
            ]


class _RepeatedNgrams:
    """Index of the n-grams in a shard's pages. A 64-bit hash of its words identifies an n-gram across shards."""

    def __init__(self, shard: _Shard, ngram_size: int):
        words = Words(shard.blocks)
        # Wrap each block in boundary tokens, and pad short blocks so that they form a complete n-gram.
        offsets = lengths_to_offsets(np.maximum(words.counts + 2, ngram_size))
        self._places = RaggedArray(
            concat_ranges(offsets[:-1] + 1, words.counts), words.offsets
        )
        tokens = np.zeros(offsets[-1], np.uint64)
        tokens[self._places.values] = words.hashes()
        _, self._ranks = suffix_array(
            pa.array(tokens).dictionary_encode().indices.to_numpy() + 1, ngram_size
        )

        page_offsets = offsets[shard.distances.offsets]
        ngram_counts = np.maximum(np.diff(page_offsets) - ngram_size + 1, 0)
        self._starts = starts = RaggedArray(
            concat_ranges(page_offsets[:-1], ngram_counts),
            lengths_to_offsets(ngram_counts),
        )
        self._runs, _ = RaggedArray(
            self._ranks[starts.values], starts.offsets
        ).distinct()
        hashes = np.zeros(len(starts.values), np.uint64)
        for i in range(ngram_size):
            hashes = splitmix64(hashes + tokens[starts.values + i])
        self._hashes = np.zeros(len(tokens) + 1, np.int64)
        self._hashes[self._ranks[starts.values]] = hashes.view(np.int64)
        self._shard = shard
        self._length = ngram_size
        self.words = words.counts

    def _tally(self, distinct_pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._runs.take(distinct_pages).values, return_counts=True)

    def counts(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield each scope's key, distinct page count, n-gram hashes and document frequency per n-gram."""
        for scope, _, distinct_pages in self._shard.scopes():
            ranks, doc_freqs = self._tally(distinct_pages)
            yield scope, len(distinct_pages), self._hashes[ranks], doc_freqs

    def covered_blocks(
        self,
        threshold: BoilerplateThreshold,
        host_stats: pa.Table | None,
        *,
        in_parts: bool = True,
    ) -> np.ndarray:
        """Flag blocks mostly covered by frequent n-grams, using ``host_stats`` if given and local counts otherwise."""
        is_frequent = np.zeros(len(self._ranks), bool)
        for scope, scope_pages, distinct_pages in self._shard.scopes():
            if scope != _HOST_SCOPE and not in_parts:
                continue
            if host_stats is None:
                (ranks, doc_freqs), scope_size = self._tally(distinct_pages), len(
                    distinct_pages
                )
                hashes = self._hashes[ranks]
            else:
                scope_stats = host_stats.filter(pc.equal(host_stats["scope"], scope))
                hashes, doc_freqs, scope_size = (
                    scope_stats[name].to_numpy() for name in ("run", "pages", "size")
                )
            min_pages = (
                threshold.pages
                if scope == _HOST_SCOPE
                else max(threshold.pages, _PAGES_PER_PART)
            )
            if len(
                frequent_hashes := hashes[
                    doc_freqs >= np.maximum(min_pages, threshold.share * scope_size)
                ]
            ):
                starts = self._starts.take(scope_pages).values
                is_frequent[starts] |= _is_in(
                    self._hashes[self._ranks[starts]], frequent_hashes
                )
        prefix_sums = lengths_to_offsets(is_frequent)
        positions = self._places.values
        is_word_covered = (
            prefix_sums[positions + 1]
            > prefix_sums[np.maximum(positions + 1 - self._length, 0)]
        )
        is_covered = (
            self._places.sums(is_word_covered) >= _COVERAGE_THRESHOLD * self.words
        )
        distances = self._shard.distances
        # A page left with less than one n-gram of unique text is a near-duplicate article, so use only the host scope.
        is_near_duplicate = (distances.sums(self.words * ~is_covered) < self._length)[
            distances.owners()
        ]
        if in_parts and (is_near_duplicate & is_covered).any():
            return np.where(
                is_near_duplicate,
                self.covered_blocks(threshold, host_stats, in_parts=False),
                is_covered,
            )
        return is_covered


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _estimate_article_levels(
    distances: RaggedArray, unique_word_counts: np.ndarray
) -> np.ndarray:
    """Estimate, for each page independently, how many container levels above the headline the article extends.

    Picks the nearest container with half of the page's unique words, or with too many to be just a byline.
    """
    page_indices = distances.owners()
    sort_order = np.lexsort((distances.values, page_indices))
    prefix_sums = lengths_to_offsets(unique_word_counts[sort_order])
    min_words = np.clip(distances.sums(unique_word_counts) / 2, 1, _BYLINE_WORDS)
    has_min_words = (
        prefix_sums[1:] - prefix_sums[distances.offsets[page_indices]]
        >= min_words[page_indices]
    )
    levels = np.full(len(distances), np.iinfo(np.int32).max)
    np.minimum.at(
        levels, page_indices[has_min_words], distances.values[sort_order][has_min_words]
    )
    return levels


def _resolve_article_levels(
    shard: _Shard, unique_word_counts: np.ndarray, host_stats: pa.Table | None
) -> np.ndarray:
    """Return each page's article level, preferring the layout median because surrounding text skews short articles."""
    distances = shard.distances
    layouts = shard.pages["layout"]
    page_levels = _estimate_article_levels(distances, unique_word_counts)
    if host_stats is None:
        by_layout = pd.Series(page_levels).groupby(layouts.to_numpy())
        median = (
            by_layout.transform("median")
            .where(by_layout.transform("size") >= _PAGES_PER_LAYOUT)
            .to_numpy()
        )
    else:
        median = (
            host_stats["median"]
            .take(pc.index_in(layouts, host_stats["layout"].combine_chunks()))
            .to_numpy()
        )
    layout_levels = np.where(np.isnan(median), page_levels, np.ceil(median))
    has_body = distances.sums(distances.values <= layout_levels[distances.owners()]) > 1
    return np.where(has_body, layout_levels, page_levels)


def _in_boilerplate_sections(
    section_sizes: RaggedArray, is_boilerplate: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Flag blocks in sections that start with boilerplate (e.g. "Sponsored") and hold under half the unique words."""
    unique_word_counts = word_counts * ~is_boilerplate
    starts = np.flatnonzero(is_boilerplate)
    prefix_sums = lengths_to_offsets(unique_word_counts)
    sizes = section_sizes.values[starts]
    is_minor = (
        2 * (prefix_sums[starts + sizes] - prefix_sums[starts])
        < section_sizes.sums(unique_word_counts)[section_sizes.owners()[starts]]
    )
    boundaries = [
        np.bincount(indices[is_minor], minlength=len(word_counts) + 1)
        for indices in (starts, starts + sizes)
    ]
    return np.cumsum(boundaries[0] - boundaries[1])[:-1] > 0


def _extract_shard_texts(
    pages: pa.Table,
    host_stats: pa.Table | None,
    ngram_size: int,
    page_threshold: BoilerplateThreshold,
    article_threshold: BoilerplateThreshold,
) -> pa.Array:
    """Extract the main text of each page in a shard. ``host_stats`` is not needed for a single-shard host."""
    shard = _Shard(pages)
    blocks = shard.blocks
    distances = shard.distances
    page_indices = shard.distances.owners()
    ngrams = _RepeatedNgrams(shard, ngram_size)
    is_page_boilerplate = ngrams.covered_blocks(page_threshold, host_stats)
    is_article_boilerplate = ngrams.covered_blocks(article_threshold, host_stats)

    in_article = (
        distances.values
        <= _resolve_article_levels(
            shard, ngrams.words * ~is_page_boilerplate, host_stats
        )[page_indices]
    )

    has_article_markup = pages["is_article"].to_numpy()
    has_article = has_article_markup | (distances.sums(~in_article) > 0)
    is_boilerplate = np.where(
        has_article[page_indices], is_article_boilerplate, is_page_boilerplate
    )
    # An explicitly marked-up article that is almost entirely repeated is a near-duplicate, not boilerplate.
    is_near_duplicate = has_article_markup & (
        distances.sums(ngrams.words * is_boilerplate)
        >= _COVERAGE_THRESHOLD * distances.sums(ngrams.words)
    )
    is_boilerplate |= _in_boilerplate_sections(
        RaggedArray.from_arrow(pages["box_sizes"]),
        is_boilerplate,
        ngrams.words * in_article,
    )
    content_indices = RaggedArray(np.arange(len(blocks)), distances.offsets).where(
        in_article & (~is_boilerplate | is_near_duplicate[page_indices])
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            content_indices.offsets.astype(np.int32),
            blocks.take(content_indices.values),
        ),
        "\n",
    )


def _scope_keys(url: Column, features: Column) -> Column:
    """Build a page's scope keys: host, first URL directory, directory plus all layout features, and each feature."""
    section = regexp_extract(url, _SECTION_PATTERN, 1)
    base_keys = array(
        lit(_HOST_SCOPE), xxhash64(section), xxhash64(section, features, size(features))
    )
    return concat(
        base_keys, transform(features, lambda feature, i: xxhash64(i, feature))
    )


def _map_shards(
    sharded_df: DataFrame,
    func: Callable[..., Iterator[dict]],
    fields: str,
    cogroup_df: DataFrame | None = None,
):
    """Apply ``func`` to the pages and any ``cogroup_df`` rows of each ``host`` and ``shard`` to produce ``fields``."""
    schema = as_struct(f"host string, shard bigint, {fields}")
    empty_table = to_arrow_schema(schema).empty_table()

    def process_shard(pages: pa.Table, *other_tables: pa.Table) -> pa.Table:
        if pages["shards"][0].as_py() is None:
            return empty_table
        key = {name: pages[name][0].as_py() for name in _SHARD_KEYS}
        tables = [
            pa.Table.from_pandas(pd.DataFrame(key | columns), empty_table.schema)
            for columns in func(pages, *other_tables)
        ]
        return pa.concat_tables([empty_table, *tables])

    if cogroup_df is None:
        return sharded_df.groupBy(*_SHARD_KEYS).applyInArrow(
            lambda pages: process_shard(pages), schema
        )
    cogrouped = sharded_df.groupBy(*_SHARD_KEYS).cogroup(
        cogroup_df.groupBy(*_SHARD_KEYS)
    )
    return cogrouped.applyInArrow(
        lambda pages, other: process_shard(pages, other), schema
    )


def _aggregate_host_stats(
    sharded_df: DataFrame,
    ngram_size: int,
    page_threshold: BoilerplateThreshold,
    article_threshold: BoilerplateThreshold,
) -> DataFrame:
    """Compute the host-level statistics needed by each shard of a multi-shard host.

    Returns two kinds of rows. N-gram rows hold the document frequency (``pages``) of each candidate n-gram (``run``)
    in a ``scope`` of ``size`` pages. Layout rows hold the ``median`` article level of a ``layout``.
    """
    # Each shard emits only the part of an n-gram's count that exceeds half the required share of its pages. The omitted
    # counts sum to at most half the threshold, so for any frequent n-gram the emitted counts reach the other half.
    half_share = min(page_threshold.share, article_threshold.share) / 2

    def count_distinct_pages(pages: pa.Table) -> Iterator[dict]:
        for scope, _, distinct_pages in _Shard(pages).scopes():
            yield {"scope": scope, "size": [len(distinct_pages)]}

    def generate_candidates(pages: pa.Table) -> Iterator[dict]:
        for scope, scope_size, hashes, doc_freqs in _RepeatedNgrams(
            _Shard(pages), ngram_size
        ).counts():
            excess = doc_freqs - int(half_share * scope_size)
            if (is_frequent := excess > 0).any():
                yield {
                    "scope": scope,
                    "run": hashes[is_frequent],
                    "excess": excess[is_frequent],
                }

    def count_candidates(pages: pa.Table, candidates: pa.Table) -> Iterator[dict]:
        for scope, _, hashes, doc_freqs in (
            _RepeatedNgrams(_Shard(pages), ngram_size).counts()
            if len(candidates)
            else ()
        ):
            scope_candidates = candidates.filter(pc.equal(candidates["scope"], scope))
            if (
                is_candidate := _is_in(hashes, scope_candidates["run"].to_numpy())
            ).any():
                yield {
                    "scope": scope,
                    "run": hashes[is_candidate],
                    "pages": doc_freqs[is_candidate],
                    "size": scope_candidates["size"][0].as_py(),
                }

    def count_article_levels(pages: pa.Table, host_stats: pa.Table) -> Iterator[dict]:
        # Skip pages without a layout, since all of their blocks are included at any level.
        if len(pages := pages.filter(pc.not_equal(pages["layout"], 0))):
            ngrams = _RepeatedNgrams(shard := _Shard(pages), ngram_size)
            page_levels = _estimate_article_levels(
                shard.distances,
                ngrams.words * ~ngrams.covered_blocks(page_threshold, host_stats),
            )
            (layouts, levels), page_counts = np.unique(
                [pages["layout"].to_numpy(), page_levels], axis=1, return_counts=True
            )
            yield {"layout": layouts, "reach": levels, "pages": page_counts}

    scope_sizes_df = _map_shards(
        sharded_df, count_distinct_pages, "scope bigint, size bigint"
    )
    scope_sizes_df = scope_sizes_df.groupBy("host", "scope").agg(
        F.sum("size").alias("size"), collect_list("shard").alias("holders")
    )
    candidates_df = (
        _map_shards(
            sharded_df, generate_candidates, "scope bigint, run bigint, excess bigint"
        )
        .groupBy("host", "scope", "run")
        .agg(F.sum("excess").alias("excess"))
        .join(scope_sizes_df.hint("merge"), ["host", "scope"])
        .where(col("excess") >= floor(half_share * col("size")))
        .select("host", explode("holders").alias("shard"), "scope", "run", "size")
    )
    counts_df = _map_shards(
        sharded_df,
        count_candidates,
        "scope bigint, run bigint, pages bigint, size bigint",
        candidates_df,
    )
    counts_df = counts_df.withColumn(
        "pages", F.sum("pages").over(Window.partitionBy("host", "scope", "run"))
    )
    medians_df = (
        _map_shards(
            sharded_df,
            count_article_levels,
            "layout bigint, reach bigint, pages bigint",
            counts_df,
        )
        .groupBy("host", "layout")
        .agg(
            percentile("reach", 0.5, col("pages")).alias("median"),
            F.sum("pages").alias("size"),
            collect_set("shard").alias("holders"),
        )
        .where(col("size") >= _PAGES_PER_LAYOUT)
        .select("host", explode("holders").alias("shard"), "layout", "median")
    )
    return counts_df.unionByName(medians_df, allowMissingColumns=True)


def extract_main_text(
    pages: DataFrame,
    *,
    ngram_size: int = NGRAM_WORDS,
    page_threshold: BoilerplateThreshold = PAGE_THRESHOLD,
    article_threshold: BoilerplateThreshold = ARTICLE_THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "page_id",
) -> DataFrame:
    """Extract the main text from rows of ``url`` and ``html``, returning the id, ``url``, ``text`` and ``n_chars``.

    Blocks are joined with newlines. In addition to repeated n-grams, content marked up as menus, ads, comments and
    similar is removed, so single-page hosts are cleaned too. Hosts with more than ``shard_bytes`` of HTML are split
    into multiple shards. Counts are summed across shards, so ``shard_bytes`` does not affect the result.

    Null or empty HTML yields empty text, and long or malformed markup is parsed in full. Pages without a host are not
    compared with other pages. Duplicate rows are preserved but count as one page. Other columns are ignored.
    """
    pages = pages.select(named(id_column).alias("id"), "url", "html")
    pages = pages.withColumn("identity", xxhash64(*pages.columns))
    row_hash = col("identity")
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    pages = pages.withColumn(
        "host", coalesce(host, concat(lit("/"), row_hash.cast("string")))
    )
    clamped_size = least(
        greatest(octet_length("html"), lit(_SMALL_PAGE_BYTES)), lit(_LARGE_PAGE_BYTES)
    )
    num_shards = ceil(F.sum(clamped_size) / shard_bytes)
    large_hosts = Lookup(
        pages.groupBy("host").agg(num_shards.alias("shards")).where("shards > 1"),
        ["host"],
    )

    def parse_batch(batch: pa.Array) -> dict:
        return dict(zip(PageBlocks._fields, zip(*map(page_blocks, batch.to_pylist()))))

    def extract_shard(shard: pa.Table, host_stats: pa.Table) -> pa.Table:
        texts = _extract_shard_texts(
            shard,
            host_stats if shard["shards"][0].is_valid else None,
            ngram_size,
            page_threshold,
            article_threshold,
        )
        return shard.select(["id", "url"]).append_column("text", texts)

    fields = "texts array<string>, distances array<int>, box_sizes array<int>, is_article boolean, layout bigint"
    parsed_df = with_struct_fields(
        pages, make_text_udf(parse_batch, f"{fields}, traits array<bigint>")("html")
    ).drop("html")
    # Partition by text hash so duplicates land in the same shard and count once. Every pass reuses this shuffle.
    shard_id = pmod(
        xxhash64("texts", when(size("texts") == 0, row_hash)),
        coalesce("shards", lit(1)),
    )
    scopes = _scope_keys(col("url"), col("traits"))
    sharded_df = (
        large_hosts.attach_to(parsed_df)
        .withColumns({"shard": shard_id, "scopes": scopes})
        .drop("identity", "traits")
    )
    host_stats_df = _aggregate_host_stats(
        sharded_df, ngram_size, page_threshold, article_threshold
    )
    schema = pages.select("id", "url", col("html").alias("text")).schema.toNullable()
    extracted_df = (
        sharded_df.groupBy(*_SHARD_KEYS)
        .cogroup(host_stats_df.groupBy(*_SHARD_KEYS))
        .applyInArrow(extract_shard, schema)
    )
    return extracted_df.select(
        col("id").alias(id_column),
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
    )
