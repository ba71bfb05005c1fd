"""SimHash bits are weighted votes of shingle hashes, and the block table search matches a brute-force search."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    LONG_TEXT,
    replace_random_words,
    reference_components,
    prose,
    shingles,
)
from tests.support import collect_sorted_rows, session_settings, get_shuffle_row_counts
from tillhouse.llm import simhash
from tillhouse.llm.jobs import compare_revisions
from tillhouse.llm.simhash import (
    RADIUS,
    _search_tiles,
    find_pairs_within_radius,
    fingerprint,
    build_table_masks,
    with_neighbours,
)
from tillhouse.llm.words import splitmix64, shingle_counts


def make_fingerprint_clusters(bits, seed):
    """Generate distinct fingerprints in a few dense clusters."""
    rng = random.Random(seed)
    centres = [0, 2**bits - 1, rng.getrandbits(bits)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(bits), rng.randrange(7)))
        for _ in range(150)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


def brute_force_hamming_pairs(values, radius):
    pairs = itertools.combinations(enumerate(values), 2)
    return [
        (i, j, (a ^ b).bit_count())
        for (i, a), (j, b) in pairs
        if (a ^ b).bit_count() <= radius
    ]


def flip_bits(value, positions):
    return value ^ sum(1 << position for position in positions)


def test_each_bit_is_weighted_vote_of_shingles(table):
    text = f"{prose(1)} {'a b c d e ' * 9}"
    hashes, counts = shingle_counts(pa.array([text]), 5)
    bits = (
        np.unpackbits(splitmix64(hashes.values).view(np.uint8))
        .reshape(-1, 64)
        .astype(int)
    )
    votes = sum(
        (2 * row - 1) * int(count).bit_length() for row, count in zip(bits, counts)
    )
    (actual,) = (
        table(DOCS_SCHEMA, (1, text)).select(fingerprint("text", bits=64)).first()
    )
    assert (
        actual == np.packbits(np.where(votes == 0, bits[0], votes > 0)).tobytes().hex()
    )


def test_similarity_decreases_with_edit_size(table):
    text = prose(1, 1000)
    edits = [
        text.upper().replace("É", "é").replace("Ü", "ü"),
        replace_random_words(text, 0, 5),
        f"{prose(1, 500)} {prose(2, 500)}",
    ]
    rows = [
        *[(doc_id, text, edit, 9) for doc_id, edit in enumerate(edits)],
        (9, LONG_TEXT, LONG_TEXT[:200_000], None),
    ]
    revisions_df = table(f"{DOCS_SCHEMA}, edited_text string, next_id bigint", *rows)
    results = compare_revisions(revisions_df).orderBy("doc_id").collect()
    assert (
        1
        == results[0].near_edited
        > results[1].near_edited
        > 0.85
        > results[2].near_edited
        > 0.58
    )
    assert 0.38 < results[0].near_next < 0.6
    assert results[3].near_edited < 0.9


def test_compare_revisions_preserves_rows_with_null_and_duplicate_ids(table):
    rows = [
        (1, "a b", None, 1),
        (1, "a b", "a b", None),
        (None, "a b", "", 1),
        (2, None, None, 9),
    ]
    result_df = compare_revisions(
        table("doc_id bigint, text string, edited_text string, next_id bigint", *rows)
    )
    assert collect_sorted_rows(result_df.select("doc_id", "near_next")) == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("bits", "radius", "count", "bucket_rows"), [(128, 6, 100, 1000), (64, 3, 10**9, 8)]
)
def test_finds_each_pair_within_radius_once(table, bits, radius, count, bucket_rows):
    values = make_fingerprint_clusters(bits, radius)
    fingerprints_df = table(
        "node bigint, fingerprint string",
        *enumerate(f"{value:0{bits // 4}x}" for value in values),
    )
    pairs_df = find_pairs_within_radius(
        fingerprints_df, count, bits=bits, radius=radius, bucket_rows=bucket_rows
    )
    assert collect_sorted_rows(pairs_df) == brute_force_hamming_pairs(values, radius)


def test_table_count_grows_with_fingerprint_count():
    assert [
        len(build_table_masks(128, 6, count)) for count in (0, 10**6, 3 * 10**10)
    ] == [7, 7, 28]


def test_tiles_scale_linearly_and_prune_most_unrelated_pairs(table):
    def emit_tile_size(tile):
        yield {"size": [len(tile.nodes)]}

    rng, tile_stats = random.Random(1), {}
    for count in (2_000, 10_000):
        rows = [(node, f"{rng.getrandbits(128):032x}", 1) for node in range(count)]
        fingerprints_df = table("node bigint, fingerprint string, copies bigint", *rows)
        tiles_df = _search_tiles(
            fingerprints_df,
            build_table_masks(128, RADIUS, count),
            500,
            emit_tile_size,
            "size bigint",
        )
        tile_stats[count] = tiles_df.selectExpr(
            "sum(size) AS members", "sum(size * (size - 1)) AS pairs"
        ).first()
    assert tile_stats[10_000].members < 5.1 * tile_stats[2_000].members
    assert tile_stats[10_000].pairs < 10_000**2 / 4


def test_does_not_shuffle_one_row_per_table_entry(table, monkeypatch):
    rng, stored_dfs = random.Random(3), []
    fingerprints_df = table(
        "node bigint, fingerprint string",
        *[(n, f"{rng.getrandbits(128):032x}") for n in range(4_000)],
    )
    monkeypatch.setattr(simhash, "store", lambda df: stored_dfs.append(df) or df)
    find_pairs_within_radius(fingerprints_df, 4_000)
    assert (
        0
        < sum(sum(get_shuffle_row_counts(stored_df)) for stored_df in stored_dfs)
        < 2 * 4_000
    )


def test_splits_hot_bucket_into_bounded_tiles(table):
    def emit_tile_size(tile):
        yield {"size": [len(tile.nodes)]}

    fingerprints_df = table(
        "node bigint, fingerprint string, copies bigint",
        *[(n, f"{n:032x}", 1) for n in range(6_000)],
    )
    tiles_df = _search_tiles(
        fingerprints_df,
        build_table_masks(128, 3, 6_000),
        1_000,
        emit_tile_size,
        "size bigint",
    )
    assert 1_000 < tiles_df.selectExpr("max(size)").first()[0] < 2_400


def test_finds_pairs_across_arrow_batches(spark, table):
    values = make_fingerprint_clusters(128, 5)
    fingerprints_df = table(
        "node bigint, fingerprint string",
        *enumerate(f"{value:032x}" for value in values),
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_rows(
            find_pairs_within_radius(
                fingerprints_df, len(values), radius=5, bucket_rows=40
            )
        ) == brute_force_hamming_pairs(values, 5)


@pytest.mark.parametrize("odd", [None, "", "0" * 16])
def test_skips_invalid_fingerprints_and_pairs_duplicate_rows(table, odd):
    rows = [(1, "0" * 32), (1, "0" * 32), (2, f"{3:032x}"), (3, odd), (None, "f" * 32)]
    pairs_df = find_pairs_within_radius(
        table("node bigint, fingerprint string", *rows), len(rows), radius=3
    )
    assert collect_sorted_rows(pairs_df) == [(1, 1, 0), (1, 2, 2), (1, 2, 2)]


def test_rejects_fingerprints_with_too_few_bits(table):
    with pytest.raises(ValueError, match="fewer than 128 bits"):
        find_pairs_within_radius(
            table("node bigint, fingerprint string", (1, "0" * 16), (2, "1" * 16)), 2
        )


def test_candidate_rate_decreases_with_fingerprint_count_at_large_radius():
    table_masks = [
        np.array(build_table_masks(128, RADIUS, count)).view(np.uint64)
        for count in (10**5, 10**7, 10**9)
    ]
    candidate_rates = [
        (0.5 ** np.bitwise_count(masks).sum(axis=1)).sum() for masks in table_masks
    ]
    assert all(
        current < previous / 4
        for previous, current in itertools.pairwise([1, *candidate_rates])
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**7, 10**9])
@pytest.mark.parametrize(
    ("bits", "radius"), [(128, RADIUS), (64, 12), (256, 49), (64, 31)]
)
def test_at_least_one_mask_excludes_all_flipped_bits_at_large_radius(
    bits, radius, count
):
    masks = np.unpackbits(
        np.array(build_table_masks(bits, radius, count), ">i8").view(np.uint8), axis=1
    )
    rng = random.Random(count)
    blocks = np.arange(bits) * (radius + 1) // bits
    for _ in range(300):
        one_per_block = [
            rng.choice(np.flatnonzero(blocks == block))
            for block in rng.sample(range(radius + 1), radius)
        ]
        for positions in (one_per_block, rng.sample(range(bits), radius)):
            assert not masks[:, positions].any(axis=1).all()


@pytest.mark.parametrize("count", [100, 10**6])
def test_finds_boundary_pairs_once_at_large_radius(table, count):
    rng, values = random.Random(count), [0]
    for step in range(300):
        values.append(flip_bits(values[-1], rng.sample(range(128), RADIUS + step % 2)))
    fingerprints_df = table(
        "node bigint, fingerprint string",
        *enumerate(f"{value:032x}" for value in values),
    )
    assert collect_sorted_rows(
        find_pairs_within_radius(fingerprints_df, count)
    ) == brute_force_hamming_pairs(values, RADIUS)


@pytest.mark.parametrize("bucket_rows", [100, 1000])
def test_counts_each_neighbour_once_when_cluster_collides_in_many_tables(
    table, bucket_rows
):
    rng = random.Random(2)
    centre = rng.getrandbits(128)
    values = [
        flip_bits(centre, rng.sample(range(128), rng.choice([2, 4, 13, 27])))
        for _ in range(600)
    ]
    pairs = [pair[:2] for pair in brute_force_hamming_pairs(values, RADIUS)]
    counts = np.bincount(np.ravel(pairs), minlength=600)
    components = reference_components(range(600), pairs)
    fingerprints_df = table(
        "doc_id bigint, fingerprint string",
        *enumerate(f"{value:032x}" for value in values),
    )
    result_df = with_neighbours(fingerprints_df, bucket_rows=bucket_rows).drop(
        "fingerprint"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, counts[doc_id], components[doc_id]) for doc_id in range(600)
    ]


@pytest.mark.parametrize("nodes", [(4, 7, 9), (9, 4, 7)])
def test_tile_links_to_min_node_regardless_of_order(nodes):
    members = np.array([nodes, (1, 1, 1), (0, 1, 3)])
    tile = simhash._Tile(
        members, np.zeros(3), np.zeros((1, 1), np.uint64), is_one_chunk=True
    )
    (summary,) = simhash._summarize_neighbours(tile, 1)
    assert summary["other"].tolist() == [4, 4, 4]


def test_sparse_tile_yields_one_batch_and_preserves_numpy_buffer_size():
    rng = random.Random(4)
    buffer_size = np.getbufsize()
    values = [rng.getrandbits(63) for _ in range(900)]
    values += [value ^ 5 for value in values[::30]]
    members = np.array([range(930), [1] * 930, values])
    (batch,) = simhash._Tile(
        members, np.zeros(930), np.zeros((1, 1), np.uint64), is_one_chunk=True
    ).partners(3)
    assert list(zip(*batch)) == brute_force_hamming_pairs(values, 3)
    assert np.getbufsize() == buffer_size


def test_neighbour_counts_and_components_include_exact_duplicates(table):
    values = make_fingerprint_clusters(128, 1) * 2
    pairs = [pair[:2] for pair in brute_force_hamming_pairs(values, 3)]
    components = reference_components(range(len(values)), pairs)
    fingerprints_df = table(
        "doc_id bigint, fingerprint string",
        *enumerate(f"{value:032x}" for value in values),
        (-1, None),
    )
    expected = [
        (n, sum(n in pair for pair in pairs), components[n]) for n in range(len(values))
    ]
    assert collect_sorted_rows(
        with_neighbours(fingerprints_df, radius=3).drop("fingerprint")
    ) == [(-1, 0, None), *expected]


@pytest.mark.parametrize("bucket_rows", [70, 1000])
def test_near_duplicate_neighbours_match_brute_force(table, bucket_rows):
    texts = [
        text
        for seed in range(100)
        for text in (prose(seed, 500), replace_random_words(prose(seed, 500), seed, 11))
    ]
    shingle_sets = [set(shingles(text)) for text in texts]
    assert all(
        0.8 <= len(a & b) / len(a | b) < 0.87
        for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
    )
    fingerprints_df = table(DOCS_SCHEMA, *enumerate(texts)).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )
    _, hex_values, counts, class_ids = zip(
        *collect_sorted_rows(with_neighbours(fingerprints_df, bucket_rows=bucket_rows))
    )
    pairs = [
        pair[:2]
        for pair in brute_force_hamming_pairs(
            [int(hex_value, 16) for hex_value in hex_values], RADIUS
        )
    ]
    assert len(pairs) >= 95 and all(
        left_id // 2 == right_id // 2 for left_id, right_id in pairs
    )
    assert list(counts) == [
        sum(doc_id in pair for pair in pairs) for doc_id in range(200)
    ]
    assert dict(enumerate(class_ids)) == reference_components(range(200), pairs)


def test_unrelated_short_texts_are_outside_radius(table):
    fingerprints_df = table(
        DOCS_SCHEMA, *enumerate(["", *(prose(seed, 6) for seed in range(200))])
    ).select(fingerprint("text"))
    assert (
        brute_force_hamming_pairs(
            [int(hex_value, 16) for (hex_value,) in fingerprints_df.collect()], RADIUS
        )
        == []
    )


def test_handles_edge_case_documents(odd_docs, no_docs):
    result_df = with_neighbours(odd_docs.withColumn("fingerprint", fingerprint("text")))
    wordless_df = result_df.where("doc_id IN (1, 2, 3)").select(
        "fingerprint", "n_neighbours", "class_id"
    )
    assert collect_sorted_rows(wordless_df) == [("0" * 32, 2, 1)] * 3
    duplicate_or_null_id_df = result_df.where("doc_id = 5 OR doc_id IS NULL").select(
        "n_neighbours", "class_id", "node"
    )
    assert collect_sorted_rows(duplicate_or_null_id_df) == [
        (0, None, "node"),
        (0, 5, "node"),
        (1, 5, "node"),
        (1, 5, "node"),
    ]
    assert with_neighbours(
        no_docs.withColumn("fingerprint", fingerprint("text"))
    ).isEmpty()
