"""Detect benchmark items in documents, even with altered numbers, names and units, using only Spark SQL.

Both sides are normalized to templates: lowercase words without punctuation, with a typed placeholder (slot) for each
number, name and unit. Sliding windows of the templates are joined by hash. Aligned matches form a run, which counts
only if it fills the item's slots consistently: where the item repeats a value, the document must repeat one too.
Items that are shorter than a window, or have windows dominated by slots, are also matched as one full-item window.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    row_key,
    store,
    store_with_metric,
    sanitize_text,
    unique_column_name,
    join_results,
)
from tillhouse.operators.joins import Lookup, union_all

WINDOW_TOKENS = 8
# Maximum number of 8-byte window hashes per broadcast. Larger benchmarks are processed in multiple blocks.
WINDOWS_PER_BLOCK = 8_000_000
# A window with fewer words than this, such as a list of numbers, is too generic, so its values must match too.
_MIN_WINDOW_WORDS = 3

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++){0,6}|[$€£¥%]"
# Number words, and the units of length, mass, volume, time, speed and money that may follow a number.
_NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred"
_UNITS = """
    mm cm m km millimeters? centimeters? meters? metres? kilometers? kilometres? inch inches foot feet ft yards? miles?
    mg g kg grams? kilograms? ounces? oz pounds? lbs? tons? ml l liters? litres? gallons? cups?
    seconds? minutes? hours? days? weeks? months? years? mph degrees? percent cents? dollars? euros?
"""


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def mask_tokens(tokens: Column) -> Column:
    """Mask tokens as ``<num>``, ``<unit>`` or ``<name>`` and lowercase the rest. Capitalized words count as names."""
    text = concat(lit(" "), array_join(tokens, " "), lit(" "))
    text = lower(regexp_replace(text, r" \p{Lu}\p{Ll}[^ ]*+", " <name>"))
    text = regexp_replace(
        text, rf" (?:\p{{N}}[^ ]*+|{'|'.join(_NUMBER_WORDS.split())})(?= )", " <num>"
    )
    text = regexp_replace(
        text, rf"<num> (?:{'|'.join(_UNITS.split())})(?= )", "<num> <unit>"
    )
    return split(trim(regexp_replace(text, "[$€£¥%]", "<unit>")), " ")


def _with_templates(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", _tokenize(col("text"))).withColumn(
        "template", mask_tokens(col("tokens"))
    )


def _explode_windows(df: DataFrame, window: int) -> DataFrame:
    """Explode ``text`` into one row per sliding window, with ``start``, ``hash``, ``tokens`` and ``template``."""
    df = _with_templates(df)
    last_start = size("tokens") - window
    df = df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    template, tokens = (
        [get(name, col("start") + offset) for offset in range(window)]
        for name in ("template", "tokens")
    )
    num_slots = functools.reduce(
        operator.add, [token.startswith("<").cast("int") for token in template]
    )
    is_generic = window - num_slots < _MIN_WINDOW_WORDS
    return df.withColumn(
        "hash", xxhash64(*template, when(is_generic, lower(concat_ws(" ", *tokens))))
    )


def _expand_case_variants(benchmark: DataFrame) -> DataFrame:
    """Expand each item into original, lowercase and title-case variants, since a copy may use any of these."""
    text = array_join(_tokenize(sanitize_text("text")), " ")
    variants = array(text, lower(text), initcap(text))
    return benchmark.select("item_id", explode(variants).alias("text")).distinct()


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the sliding windows for every case variant of each benchmark item."""
    start_pos = col("start") + 1
    return _explode_windows(
        _expand_case_variants(benchmark).withColumn("spelling", xxhash64("text")),
        window,
    ).select(
        "hash",
        "item_id",
        "spelling",
        size("tokens").alias("item_tokens"),
        col("start").alias("item_start"),
        F.slice("tokens", start_pos, window).alias("item_values"),
        F.slice("template", start_pos, window).alias("item_template"),
    )


def _count_informative_words(template: Column) -> Column:
    """Count unmasked words, ignoring single letters, which stay unmasked in title case while others become names."""
    return regexp_count(array_join(template, " "), lit("(?:^| )[^< ][^ ]"))


def _full_item_hash(template: Column, tokens: Column, window: int) -> Column:
    """Hash a full item, including its values if it has no informative words, or is short and has too few."""
    is_generic = _count_informative_words(template) < when(
        size(template) < window, _MIN_WINDOW_WORDS
    ).otherwise(1)
    return xxhash64(
        size(template), template, when(is_generic, lower(array_join(tokens, " ")))
    )


def _build_full_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build one full-item window for each case variant that is short or has a window with too few words.

    Its join key is ``anchor``: the hash of the ``width`` template tokens at ``offset``, the span with the most words.
    """
    df = _with_templates(
        _expand_case_variants(benchmark).where("text != ''")
    ).withColumn("item_tokens", size("tokens"))
    template = col("template")
    length = col("item_tokens")
    width = least(length, lit(window))

    def count_window_words(start_pos: Column) -> Column:
        return size(
            F.filter(
                F.slice(template, start_pos, width),
                lambda token: ~token.startswith("<"),
            )
        )

    df = df.withColumn(
        "words", transform(sequence(lit(1), length - width + 1), count_window_words)
    )
    offset = (array_position("words", array_max("words")) - 1).cast("int")
    # Items with no informative words must match on values, which the sliding windows already handle.
    is_slot_dense = (array_min("words") < _MIN_WINDOW_WORDS) & (
        _count_informative_words(template) > 0
    )
    return store(
        df.select(
            _full_item_hash(template, col("tokens"), window).alias("hash"),
            "item_id",
            # Use a separate variant id so an inconsistent full match does not invalidate consistent partial matches.
            xxhash64("text", length).alias("spelling"),
            length,
            lit(0).alias("item_start"),
            col("tokens").alias("item_values"),
            template.alias("item_template"),
            xxhash64(F.slice(template, offset + 1, width)).alias("anchor"),
            width.alias("width"),
            offset.alias("offset"),
            ((length < window) | is_slot_dense).alias("is_needed"),
        )
    ).where("is_needed")


def _find_full_item_matches(
    texts: DataFrame, full_items: DataFrame, widths: list[int], window: int
) -> DataFrame:
    """Find spans in ``texts`` whose hash matches one of ``full_items``. ``widths`` lists the items' anchor widths."""
    df = _with_templates(texts).withColumn(
        "place", explode(sequence(lit(0), size("template") - 1))
    )
    masked_tokens = [get("template", col("place") + offset) for offset in range(window)]
    anchors = [
        when(masked_tokens[width - 1].isNotNull(), xxhash64(*masked_tokens[:width]))
        for width in widths
    ]
    start = col("place") - col("offset")
    start_pos = greatest(start, lit(0)) + 1
    template, values = (
        F.slice(name, start_pos, col("item_tokens")) for name in ("template", "tokens")
    )
    span_hash = _full_item_hash(template, values, window)
    return (
        df.withColumn("anchor", explode(array(*anchors)))
        .join(
            broadcast(full_items.select("anchor", "offset", "item_tokens").distinct()),
            "anchor",
        )
        .where(start >= 0)
        .select(
            "key", span_hash.alias("hash"), start.alias("start"), values.alias("values")
        )
        .join(broadcast(full_items.select("hash")), "hash", "semi")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_TOKENS,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Return ``matched_tokens``, ``coverage`` and ``changed_slots`` per document ``key`` and leaked ``item_id``.

    ``benchmark`` has ``item_id`` and ``text``. A run is consistent if at least ``min_consistency`` of its slots
    agree with a single substitution of the item's values. An item has leaked if consistent runs cover ``min_tokens``
    of its tokens, or a ``min_coverage`` fraction of them. Items shorter than ``window`` tokens must match in
    full. Document text is not shuffled, except for the windows that also occur in the benchmark.
    """
    item_windows = store(_build_item_windows(benchmark, window))
    hashes, num_hashes = store_with_metric(
        item_windows.select("hash").distinct(), count("*")
    )
    num_blocks = max(1, math.ceil(num_hashes / windows_per_block))
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    hits = union_all(
        _explode_windows(texts, window)
        .join(broadcast(hashes.where(pmod("hash", lit(num_blocks)) == block)), "hash")
        .select(
            "key",
            "hash",
            "start",
            F.slice("tokens", col("start") + 1, window).alias("values"),
        )
        for block in range(num_blocks)
    )
    full_items = _build_full_item_windows(benchmark, window)
    if width_counts := dict(full_items.groupBy("width").count().collect()):
        # A full item takes about four times as much broadcast space as a window.
        num_blocks = math.ceil(4 * sum(width_counts.values()) / windows_per_block)
        block_dfs = (
            full_items.where(pmod("hash", lit(num_blocks)) == block)
            for block in range(num_blocks)
        )
        hits = union_all(
            [
                hits,
                *(
                    _find_full_item_matches(texts, df, sorted(width_counts), window)
                    for df in block_dfs
                ),
            ]
        )
        item_windows = item_windows.unionByName(
            full_items.select(*item_windows.columns)
        )

    def align_token(token: Column, offset: Column) -> Column:
        is_slot = token.startswith("<")
        expected, actual = (
            when(is_slot, lower(get(name, offset)))
            for name in ("item_values", "values")
        )
        return struct(
            (col("item_start") + offset).alias("place"),
            expected.alias("stated"),
            actual.alias("found"),
        )

    group_keys = ["key", "item_id", "spelling", "item_tokens"]
    shift = (col("start") - col("item_start")).alias("shift")
    matches = hits.join(item_windows.hint("merge"), "hash")
    aligned_tokens = matches.withColumn(
        "place", explode(transform("item_template", align_token))
    )
    runs = aligned_tokens.groupBy(*group_keys, shift).agg(
        collect_set("place").alias("places")
    )
    runs = runs.withColumn(
        "slots", F.filter("places", lambda token: token["stated"].isNotNull())
    )
    num_bindings = size(array_distinct(arrays_zip("slots.stated", "slots.found")))
    num_conflicts = num_bindings - size(array_distinct("slots.stated"))
    changed = F.filter("slots", lambda slot: slot["stated"] != slot["found"])

    def count_positions(tokens: Column) -> Column:
        return size(array_distinct(flatten(collect_set(sort_array(tokens["place"])))))

    leaks = (
        runs.where(size("slots") - num_conflicts >= min_consistency * size("slots"))
        .groupBy(*group_keys)
        .agg(
            count_positions(col("places")).alias("matched_tokens"),
            count_positions(changed).alias("changed_slots"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_tokens"))
        .where(
            (col("matched_tokens") >= min_tokens) | (col("coverage") >= min_coverage)
        )
    )
    best_match = F.max(struct("matched_tokens", "coverage", "changed_slots")).alias(
        "best"
    )
    return (
        leaks.groupBy("key", "item_id")
        .agg(best_match)
        .select("key", "item_id", "best.*")
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the ``find_leaks`` metrics for the item with the longest match.

    Ties go to the highest item id. Each row is evaluated on its own full text, even if its id is null or
    duplicated. Null and empty texts are clean, as are all rows when the benchmark is empty; clean rows get a
    null ``item_id`` and zero metrics. Existing columns with the output names are overwritten; all others are kept.
    """
    leaks = find_leaks(
        docs, benchmark, id_column=id_column, text_column=text_column, **options
    )
    metrics = ["matched_tokens", "coverage", "changed_slots"]
    top_leaks = leaks.groupBy("key").agg(
        count("*").alias("n_items"), F.max(struct(*metrics, "item_id")).alias("leak")
    )
    results = top_leaks.select(
        "key", lit(True).alias("contaminated"), "n_items", "leak.*"
    )
    defaults = {
        "contaminated": lit(False),
        **dict.fromkeys(["n_items", *metrics], lit(0)),
    }
    return join_results(docs, row_key(id_column, text_column), results, defaults)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks`` and return the rest unchanged."""
    key_column = unique_column_name(docs, "_key")
    leaks = find_leaks(
        docs, benchmark, id_column=id_column, text_column=text_column, **options
    )
    contaminated = Lookup(
        leaks.select(col("key").alias(key_column)).distinct(), [key_column]
    )
    return contaminated.attach_to(
        docs.withColumn(key_column, row_key(id_column, text_column)), "anti"
    ).drop(key_column)
