"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Similar pairs are found by the pivot-based join in ``voronoi``. Pivots alone cannot separate unrelated documents,
which are all at distance 1 from every pivot, so two lossless filters first build the join's top-level regions:

1. A document with too many unique shingles (found in no other document) cannot have a match. Checking a quarter
   of its shingles is enough to prove this.
2. Matching documents share one of their rarest shingles (the prefix filter of Chaudhuri et al., 2006). Documents
   connected by these shingles form a region, and no matching pair crosses regions.

Documents with identical shingle sets are collapsed into one weighted set, as are those that differ only in their
unique shingles. Exact duplicates and templated documents therefore generate no candidate pairs.
"""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    reverse,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.quoting import named
from tillhouse.llm.components import connected_components, with_component_minima
from tillhouse.llm.frames import (
    row_key,
    store,
    stored_briefly,
    make_text_udf,
    unique_column_name,
)
from tillhouse.llm.voronoi import MAX_TASK_COST, voronoi_join
from tillhouse.llm.words import shingle_counts
from tillhouse.operators.joins import Lookup, lookup_join

# A set's sample extends past the standard prefix by about the required overlap divided by this value.
_SAMPLE_MARGIN = 16
_SLICE_BYTES = 512 * 1024


def _compute_sketches(
    texts: pa.Array, similarity: Fraction, shingle_words: int
) -> dict:
    """Compute each shingle set's size, digest, sample of smallest hashes, and limit on unique hashes in the sample.

    If a match must share ``overlap`` shingles, the smallest ``size - overlap + margin`` hashes include the smallest
    ``margin`` shared ones. The limit uses the margin of the smallest possible match, which is the lower bound.
    """
    shingle_sets, _ = shingle_counts(texts, shingle_words)

    def required_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * similarity.numerator // similarity.denominator)

    def margin(sizes: np.ndarray) -> np.ndarray:
        return -(-required_overlap(sizes) // _SAMPLE_MARGIN)

    overlap = required_overlap(shingle_sets.lengths)
    sample = shingle_sets.heads(
        shingle_sets.lengths - overlap + margin(shingle_sets.lengths)
    )
    bounds = itertools.pairwise(shingle_sets.offsets.tolist())
    return {
        "size": shingle_sets.lengths,
        "digest": [
            xxhash.xxh3_128_digest(shingle_sets.values[start:stop])
            for start, stop in bounds
        ],
        "sample": sample.to_arrow(),
        "allowance": sample.lengths - margin(overlap),
    }


def _screen_candidates(
    texts: DataFrame, similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Assign each row a ``node`` id, its shingle set's ``size`` and ``digest``, and a ``may_link`` candidate flag."""
    sketch_udf = make_text_udf(
        lambda batch: _compute_sketches(batch, similarity, shingle_words),
        "size bigint, digest binary, sample array<bigint>, allowance bigint",
        max_bytes=_SLICE_BYTES,
    )
    sketched = texts.select("key", sketch_udf("text").alias("sketch")).select(
        "key", "sketch.*"
    )
    is_candidate = (col("size") > 0) & (zeroifnull("own") <= col("allowance"))
    with stored_briefly(
        sketched.withColumn("node", monotonically_increasing_id())
    ) as sketches:
        by_shingle = sketches.select(
            "node", explode("sample").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("node").alias("node"), count("*").alias("holders")
        ).where("holders = 1")
        unique_counts = unique_shingles.groupBy("node").agg(count("*").alias("own"))
        joined = sketches.join(unique_counts.hint("merge"), "node", "left")
        return store(
            joined.select(
                "key", "node", "size", "digest", is_candidate.alias("may_link")
            )
        )


def _min_overlap(similarity: Fraction) -> Column:
    return expr(f"(size * {similarity.numerator} - 1) div {similarity.denominator} + 1")


def _find_shared_shingles(
    texts: DataFrame, distinct_sets: DataFrame, similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to match, listing those in ``elements``, rarest first."""
    shingle_udf = make_text_udf(
        lambda batch: {"hashes": shingle_counts(batch, shingle_words)[0].to_arrow()},
        "hashes array<bigint>",
        max_bytes=_SLICE_BYTES,
    )
    representatives = Lookup(
        distinct_sets.select("key", "node"), ["key"], is_stored=True
    ).attach_to(texts, "inner")
    hashed = representatives.select(
        "node", shingle_udf("text")["hashes"].alias("hashes")
    ).dropDuplicates(["node"])
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))[
        "shingle"
    ].alias("elements")
    with stored_briefly(hashed) as shingle_sets:
        postings = shingle_sets.select("node", explode("hashes").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(count("*").alias("holders"))
        with stored_briefly(frequencies.where("holders > 1")) as shared_shingles:
            ranked = (
                postings.join(shared_shingles.hint("merge"), "shingle")
                .groupBy("node")
                .agg(rarest_first)
            )
            with_sizes = ranked.join(
                distinct_sets.select("node", "size", "weight").hint("merge"), "node"
            )
            return store(with_sizes.where(size("elements") >= _min_overlap(similarity)))


def _assign_proxies(shingle_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Map each ``node`` to the ``proxy`` that represents it in the join, with the group's total ``proxy_weight``.

    Sets of the same size that differ only in unique shingles, such as a template filled with different numbers, are
    equidistant from every other set. If they also match each other, one of them can represent the whole group.
    """
    numerator, denominator = similarity.as_integer_ratio()
    variants_match = size("elements").cast("bigint") * (
        numerator + denominator
    ) >= 2 * numerator * col("size")
    signature = when(
        variants_match,
        array("size", xxhash64("elements"), xxhash64(reverse("elements"))),
    )
    keyed = shingle_sets.select(
        "node", "weight", signature.otherwise(array("node")).alias("kind")
    )
    proxies = store(
        keyed.groupBy("kind").agg(
            F.min("node").alias("proxy"), F.sum("weight").alias("proxy_weight")
        )
    )
    return store(
        keyed.join(proxies.hint("merge"), "kind").select(
            "node", "proxy", "proxy_weight"
        )
    )


def _assign_regions(shingle_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the sets that share a prefix shingle with another set, with their connected component as ``region``."""
    prefix = F.slice(
        "elements", 1, (size("elements") - _min_overlap(similarity) + 1).cast("int")
    )
    postings = shingle_sets.select("node", explode(prefix).alias("shingle"))
    min_nodes = postings.groupBy("shingle").agg(
        F.min("node").alias("leader"), count("*").alias("holders")
    )
    edges = postings.join(
        store(min_nodes.where("holders > 1")).hint("merge"), "shingle"
    ).select("node", "leader")
    return shingle_sets.join(
        connected_components(edges).hint("merge"), "node"
    ).withColumnRenamed("component", "region")


def _cluster_near_duplicates(
    texts: DataFrame, threshold: float, shingle_words: int, task_load: int
) -> DataFrame:
    """Return each row's ``key`` and ``size``, plus ``n_links``, ``first_id`` and ``first_key`` for candidate rows."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    screened = _screen_candidates(texts, similarity, shingle_words)
    distinct_sets = store(
        screened.where("may_link")
        .groupBy("digest", "size")
        .agg(
            F.min("node").alias("node"),
            F.min("key").alias("key"),
            F.min("key.id").alias("id"),
            count("*").alias("weight"),
        )
    )
    shingle_sets = _find_shared_shingles(
        texts, distinct_sets, similarity, shingle_words
    )
    proxy_mapping = _assign_proxies(shingle_sets, similarity)
    proxies = proxy_mapping.where("node = proxy").select(
        "node", col("proxy_weight").alias("weight")
    )
    region_members = _assign_regions(shingle_sets.drop("weight"), similarity).join(
        proxies.hint("merge"), "node"
    )
    matches = store(voronoi_join(region_members, similarity, task_load=task_load))

    external_link_counts = matches.groupBy(col("node").alias("proxy")).agg(
        F.sum("links").alias("links")
    )
    nodes = distinct_sets.join(
        lookup_join(proxy_mapping, external_link_counts, ["proxy"]).hint("merge"),
        "node",
        "left",
    )
    edges = matches.select("node", "partner").union(
        proxy_mapping.select("node", "proxy")
    )
    components = with_component_minima(
        nodes, edges, first_id=col("id"), first_key=col("key")
    )
    n_links = zeroifnull("links") + coalesce("proxy_weight", "weight") - 1
    return lookup_join(
        screened,
        components.select("digest", "first_id", "first_key", n_links.alias("n_links")),
        ["digest"],
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    task_load: int = MAX_TASK_COST,
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive).
    ``component_id`` is the smallest id in the row's connected component, including its own, and ``n_links`` counts
    the directly linked rows. Shingles are compared by 64-bit hash, and texts are never truncated.
    ``task_load`` limits memory use per task and does not affect the result.

    A null text or one without words has no shingles or links. Each row is a separate document, even with a null or
    duplicate id, so duplicate rows link to each other. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(
        row_key(id_column, text_column).alias("key"), named(text_column).alias("text")
    )
    return _cluster_near_duplicates(texts, threshold, shingle_words, task_load).select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("first_id", "key.id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    task_load: int = MAX_TASK_COST,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Null ids sort first, and duplicate rows are reduced to one. Rows without words have no links, so they are
    all kept.
    """
    key = row_key(id_column, text_column)
    clustered = _cluster_near_duplicates(
        docs.select(key.alias("key"), named(text_column).alias("text")),
        threshold,
        shingle_words,
        task_load,
    )
    key_column = unique_column_name(docs, "_key")
    is_first = col("key") == col("first_key")
    counts = (
        clustered.where("n_links > 0")
        .groupBy(col("key").alias(key_column), is_first.alias("is_first"))
        .count()
    )
    duplicate_keys = store(counts.where(~col("is_first") | (col("count") > 1)))

    keyed = docs.withColumn(key_column, key)
    deduplicated = Lookup(
        duplicate_keys.select(key_column), [key_column], is_stored=True
    ).attach_to(keyed, "anti")
    repeated_first_keys = Lookup(
        duplicate_keys.where("is_first").select(key_column),
        [key_column],
        is_stored=True,
    )
    if not repeated_first_keys.is_empty:
        deduplicated = deduplicated.unionByName(
            repeated_first_keys.attach_to(keyed, "semi").dropDuplicates([key_column])
        )
    return deduplicated.drop(key_column)
