"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007).

For a large radius, table keys come from a covering LSH family (Pagh, 2016). Neither scheme has false negatives.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substring,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.quoting import named
from tillhouse.llm.components import with_component_minima
from tillhouse.llm.frames import (
    limit_arrow_batch_size,
    store,
    store_with_metric,
    make_text_udf,
    join_results,
)
from tillhouse.llm.ragged import RaggedArray, slice_by_weight
from tillhouse.llm.words import splitmix64, shingle_counts
from tillhouse.operators.joins import lookup_join, union_all

BITS = 128
# Texts at Jaccard similarity 0.8 differ in 19 +/- 4 bits, and unrelated texts in 64 +/- 6.
RADIUS = 26
BUCKET_ROWS = 32_768
# Table keys are sized so that at most about this many unrelated fingerprints collide on a key.
_RANDOM_COLLISIONS = 16
# Use covering tables if block keys need more than this many tables, or more than this fraction of unrelated pairs collide.
_USEFUL_TABLES, _USEFUL_SHARE = 1_000, 0.01
# Blocks per covering group. Fewer give keys barely longer than a block; each extra block doubles the table count.
_MIN_GROUP_BLOCKS, _MAX_GROUP_BLOCKS = 3, 9
# Comparisons per fingerprint that an extra table must save to justify its shuffle.
_ENTRY_COST = 1_000
_TABLES_PER_PASS = 32
# Chunk capacity in average shards (so few shards are split) and in full shard batches (so splits are balanced).
_SHARDS_PER_CHUNK, _PARCELS_PER_CHUNK = 4, 256
# With fewer fingerprints than this, startup overhead takes up much of a Python task's runtime.
_FINGERPRINTS_PER_TASK = 16_384
_PAIRS_PER_BATCH = 65_536
_BUFFER_VALUES = 256
_SLICE_BYTES = 512 * 1024
_BYTE_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def _compute_simhash(texts: pa.Array, bits: int, shingle_words: int) -> dict:
    """Compute the SimHash of each text. Shingle weights are summed per byte value, then expanded to per-bit votes."""
    shingles, counts = shingle_counts(texts, shingle_words)
    weights = np.frexp(counts)[1].astype(float)
    weights[shingles.offsets[:-1][shingles.lengths > 0]] += 0.5
    bin_offsets = shingles.owners() * 256
    hashes = shingles.values.view(np.uint64)
    votes = []
    for _ in range(bits // 64):
        hashes = splitmix64(hashes)
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T:
            votes.append(
                np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(
                    -1, 256
                )
                @ _BYTE_VOTES
            )
    return {
        "digits": [
            row.tobytes().hex() for row in np.packbits(np.hstack(votes) > 0, axis=1)
        ]
    }


def fingerprint(
    text_column: str, *, bits: int = BITS, shingle_words: int = 5
) -> Column:
    """Return the SimHash of each full text as ``bits`` / 4 hexadecimal digits.

    Features are word shingles, weighted 1 + floor(log2 n) for n occurrences. The shingle with the minimum hash breaks
    ties, since a fixed tie-breaker would make all short texts look similar. A null, empty or wordless text gets an
    all-zero fingerprint.
    """
    if bits < 64 or bits % 64:
        raise ValueError("bits must be a positive multiple of 64")
    simhash_udf = make_text_udf(
        lambda texts: _compute_simhash(texts, bits, shingle_words),
        "digits string",
        max_bytes=_SLICE_BYTES,
    )
    return simhash_udf(text_column)["digits"]


def _lanes(digits: Column, bits: int) -> Column:
    """Parse a hexadecimal fingerprint into an array of 64-bit integers (lanes)."""
    parts = [substring(digits, start + 1, 16) for start in range(0, bits // 4, 16)]
    return array(*[conv(part, 16, -10).cast("bigint") for part in parts])


def _hamming_distance(
    left: Column, right: Column, bits: int, mask: Column | None = None
) -> Column:
    """Return the Hamming distance between two lane arrays, restricted to the bits in ``mask`` if given."""
    diffs = [left[lane].bitwiseXOR(right[lane]) for lane in range(bits // 64)]
    if mask is not None:
        diffs = [diff.bitwiseAND(mask[lane]) for lane, diff in enumerate(diffs)]
    return functools.reduce(operator.add, map(bit_count, diffs))


def hamming_similarity(left: Column, right: Column, *, bits: int = BITS) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - _hamming_distance(_lanes(left, bits), _lanes(right, bits), bits) / bits


def _build_covering_keys(bits: int, radius: int, num_groups: int) -> np.ndarray:
    """Build a boolean key mask for each table, partitioning ``radius`` + 1 blocks into ``num_groups`` groups.

    Two fingerprints within the radius differ in fewer than k bits of some group of k blocks. Each bit of that group
    gets a k-bit label, and each nonzero k-bit vector gets a table, keyed by the bits whose labels have an odd dot
    product with it. Fewer than k homogeneous linear equations in k unknowns have a nonzero solution, so one of these
    keys avoids all the differing bits. This holds for any labels; each is chosen greedily to lengthen the shortest keys.
    """
    block_of_bit = np.arange(bits) * (radius + 1) // bits
    keys = []
    for blocks in np.array_split(np.arange(radius + 1), num_groups):
        vectors = np.arange(1, 2 ** len(blocks))
        is_odd = np.bitwise_count(vectors[:, None] & vectors) % 2 == 1
        in_key = np.zeros((len(vectors), bits), bool)
        for bit in np.flatnonzero(np.isin(block_of_bit, blocks)):
            in_key[:, bit] = is_odd[
                np.argmax(is_odd @ _collision_probabilities(in_key))
            ]
        keys.append(in_key)
    return np.vstack(keys)


def _collision_probabilities(keys: np.ndarray) -> np.ndarray:
    """Return the probability that two unrelated fingerprints collide in each table."""
    return 0.5 ** keys.sum(axis=1)


def _choose_covering_masks(
    bits: int, radius: int, num_fingerprints: int
) -> list[list[int]]:
    """Return the covering masks with the lowest build and search cost, or one empty mask if they save no comparisons."""

    def estimate_cost(keys: np.ndarray) -> float:
        return (
            len(keys) * _ENTRY_COST
            + _collision_probabilities(keys).sum() * num_fingerprints / 2
        )

    min_groups, max_groups = (
        math.ceil((radius + 1) / blocks)
        for blocks in (_MAX_GROUP_BLOCKS, _MIN_GROUP_BLOCKS)
    )
    keys = min(
        (
            _build_covering_keys(bits, radius, groups)
            for groups in range(min_groups, max_groups + 1)
        ),
        key=estimate_cost,
    )
    if _collision_probabilities(keys).sum() >= 1:
        return [[0] * (bits // 64)]
    return np.packbits(keys, axis=1).view(">i8").tolist()


def build_table_masks(bits: int, radius: int, num_fingerprints: int) -> list[list[int]]:
    """Return each table's key bits (the prefix of its permutation) as a mask in 64-bit lanes.

    The bits are split into more than ``radius`` blocks, with one table for each way to omit ``radius`` of them, so
    fingerprints within the radius collide in at least one table. Larger inputs use more blocks, which gives more
    tables with longer keys. With a large radius the blocks are too short to separate unrelated fingerprints, so
    covering tables are used instead, whose keys combine subsets of bits from several blocks.
    """
    if not 0 <= radius < bits // 2:
        raise ValueError("the radius must be at least 0 and below half the bits")
    key_bits = min(math.log2(max(num_fingerprints, 1) / _RANDOM_COLLISIONS), bits / 2)
    key_blocks = 1
    while bits * key_blocks / (radius + key_blocks) < key_bits:
        key_blocks += 1
    num_tables = math.comb(radius + key_blocks, key_blocks)
    if num_tables > min(
        _USEFUL_TABLES,
        _USEFUL_SHARE * 2 ** min(bits * key_blocks / (radius + key_blocks), 64),
    ):
        return _choose_covering_masks(bits, radius, num_fingerprints)
    block_of_bit = np.arange(bits) * (radius + key_blocks) // bits
    block_combinations = itertools.combinations(range(radius + key_blocks), key_blocks)
    return [
        np.packbits(np.isin(block_of_bit, blocks)).view(">i8").tolist()
        for blocks in block_combinations
    ]


class _Tile:
    """The fingerprints in one or two chunks of a bucket. ``masks`` covers all tables up to and including the bucket's.

    ``members`` holds the node, copies and lane columns, sorted by ``chunks`` in ascending order.
    """

    def __init__(
        self,
        members: np.ndarray,
        chunks: np.ndarray,
        masks: np.ndarray,
        is_one_chunk: bool,
    ):
        self.nodes = members[0]
        self.copies = members[1]
        self._lanes = members[2:].view(np.uint64)
        self._masks, self._distance_type = masks, np.min_scalar_type(
            64 * len(self._lanes)
        )
        # Index of the first comparison candidate for each member.
        self._firsts = (
            np.arange(len(chunks)) + 1
            if is_one_chunk
            else np.searchsorted(chunks, chunks, "right")
        )

    def _common_keys(self) -> np.ndarray:
        """Return a bitmap per member of the earlier tables (first 64 only) in which it has the majority key."""
        bit_matrix = np.unpackbits(self._lanes.T.copy().view(np.uint8), axis=1)
        majority = np.packbits(bit_matrix.mean(axis=0) > 0.5).view(np.uint64)
        diffs = self._lanes ^ majority[:, None]
        common_keys = np.zeros(len(self.nodes), np.uint64)
        for table, mask in enumerate(self._masks[:-1][:64]):
            common_keys[~(diffs & mask[:, None]).any(axis=0)] |= np.uint64(1 << table)
        return common_keys

    def _first_met(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs to emit. To deduplicate, a pair is emitted only by the first table it collides in."""
        indices = np.flatnonzero(right >= self._firsts[left])
        diffs = self._lanes.take(left, axis=1) ^ self._lanes.take(right, axis=1)
        indices = indices[
            ~(diffs.take(indices, axis=1) & self._masks[-1, :, None]).any(axis=0)
        ]
        earlier_masks = self._masks[:-1, :, None]
        while len(indices) and len(earlier_masks):
            step = math.ceil(_PAIRS_PER_BATCH / 8 / len(indices))
            indices = indices[
                (diffs.take(indices, axis=1) & earlier_masks[:step])
                .any(axis=1)
                .all(axis=0)
            ]
            earlier_masks = earlier_masks[step:]
        return indices

    def _distances(self, row_slice: slice, first: int) -> np.ndarray:
        """Return the Hamming distance from each member in ``row_slice`` to each member from index ``first`` onwards."""
        distances = np.zeros(
            (row_slice.stop - row_slice.start, len(self.nodes) - first),
            self._distance_type,
        )
        with np.errstate():
            # NumPy copies rows that are shorter than its buffer, which costs more than comparing them.
            np.setbufsize(_BUFFER_VALUES)
            for lane in self._lanes:
                distances += np.bitwise_count(lane[row_slice, None] ^ lane[first:])
        return distances

    def _close(self, radius: int) -> Iterator[np.ndarray]:
        """Yield index pairs within ``radius``, a superset of those this tile emits. Small batches are coalesced."""
        size = len(self.nodes)
        common_keys = None
        buffer = []
        count = 0
        for row_slice in slice_by_weight(
            size - self._firsts[self._firsts < size], _PAIRS_PER_BATCH
        ):
            first = int(self._firsts[row_slice.start])
            is_close = self._distances(row_slice, first) <= radius
            if np.count_nonzero(is_close) > _PAIRS_PER_BATCH // 64:
                # A cluster of near-duplicates collides in most tables; prune most of its repeated pairs in one step.
                common_keys = (
                    self._common_keys() if common_keys is None else common_keys
                )
                is_close &= (common_keys[row_slice, None] & common_keys[first:]) == 0
            rows, columns = np.divmod(np.flatnonzero(is_close), size - first)
            buffer.append((rows + row_slice.start, columns + first))
            count += len(rows)
            if count > _PAIRS_PER_BATCH // 16:
                yield np.hstack(buffer)
                buffer, count = [], 0
        if count:
            yield np.hstack(buffer)

    def partners(
        self, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of pairs within ``radius`` as (lower indices, higher indices, distances)."""
        for pairs in self._close(radius):
            if len(new_indices := self._first_met(*pairs)):
                left, right = pairs.take(new_indices, axis=1)
                diffs = self._lanes.take(left, axis=1) ^ self._lanes.take(right, axis=1)
                yield left, right, np.bitwise_count(diffs).sum(
                    axis=0, dtype=self._distance_type
                )


def _hash_bucket_keys(lanes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Hash the key bits that ``mask`` selects from each fingerprint."""
    keys = lanes.view(np.uint64) & mask[:, None]
    return functools.reduce(lambda acc, key: splitmix64(acc ^ key), keys, 0)


def _batch_by_shard(
    fingerprints: DataFrame,
    masks: np.ndarray,
    tables: range,
    num_shards: int,
    batch_rows: int,
    columns: list[str],
) -> DataFrame:
    """Hash-partition the buckets of each of ``tables`` into ``num_shards`` shards and batch the fingerprints by shard.

    ``fingerprints`` has node, copies and lane columns. Each output row is a shard batch with a ``table``, a ``shard``,
    and an array for each of ``columns``, whose ``size`` is at most ``batch_rows``. Spark's per-row overhead far exceeds
    the cost of these few values, so batching avoids emitting one row per fingerprint and table.
    """

    def build_shard_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lanes = np.array([lane.to_numpy() for lane in batch.columns[2:]])
            for table in tables:
                shard = (_hash_bucket_keys(lanes, masks[table]) % num_shards).astype(
                    np.int64
                )
                order = np.argsort(shard)
                is_start = np.diff(shard[order], prepend=-1) != 0
                is_start[::batch_rows] = True
                starts = np.flatnonzero(is_start)
                bounds = np.append(starts, len(batch))
                shard_batches = {
                    "table": np.full(len(starts), table),
                    "shard": shard[order[starts]],
                    "size": np.diff(bounds),
                }
                for name in columns:
                    shard_batches[name] = RaggedArray(
                        batch[name].to_numpy()[order], bounds
                    ).to_arrow()
                yield pa.RecordBatch.from_pydict(shard_batches)

    array_fields = "".join(f", {name} array<bigint>" for name in columns)
    return fingerprints.mapInArrow(
        build_shard_batches, f"table bigint, shard bigint, size bigint{array_fields}"
    )


def _group_shard_batches(
    fingerprints: DataFrame,
    count: int,
    masks: np.ndarray,
    tables: range,
    bucket_rows: int,
) -> GroupedData:
    """Batch ``count`` fingerprints and group by table and shard, and by chunk pair for shards over ``bucket_rows``."""
    num_shards = count * _SHARDS_PER_CHUNK // bucket_rows + 1
    batch_rows = math.ceil(bucket_rows / _PARCELS_PER_CHUNK)
    sizes = _batch_by_shard(
        fingerprints, masks, tables, num_shards, batch_rows, []
    ).groupBy("table", "shard")
    oversized = sizes.agg(ceil(F.sum("size") / bucket_rows).alias("chunks")).where(
        "chunks > 1"
    )
    chunk = col("chunk")
    num_chunks = coalesce("chunks", lit(1))
    return (
        lookup_join(
            _batch_by_shard(
                fingerprints,
                masks,
                tables,
                num_shards,
                batch_rows,
                fingerprints.columns,
            ),
            oversized,
            ["table", "shard"],
        )
        .withColumn("chunk", pmod(xxhash64(col("node")[0]), num_chunks))
        .withColumn("facing", explode(sequence(lit(0), num_chunks - 1)))
        .groupBy(
            "table",
            "shard",
            least(chunk, "facing").alias("low"),
            greatest(chunk, "facing").alias("high"),
        )
    )


def _iter_tiles(
    shard_batches: pa.Table, columns: list[str], masks: np.ndarray, is_one_chunk: bool
) -> Iterator[_Tile]:
    """Bucket ``shard_batches`` by the last of ``masks`` and yield a tile for each bucket with more than one member."""
    members = np.array(
        [pc.list_flatten(shard_batches[name]).to_numpy() for name in columns]
    )
    chunks = np.repeat(
        shard_batches["chunk"].to_numpy(), shard_batches["size"].to_numpy()
    )
    buckets = _hash_bucket_keys(members[2:], masks[-1])
    order = np.lexsort([chunks, buckets])
    bounds = np.concatenate(
        [[0], np.flatnonzero(np.diff(buckets[order])) + 1, [len(order)]]
    )
    for bucket in np.flatnonzero(np.diff(bounds) > 1):
        indices = order[bounds[bucket] : bounds[bucket + 1]]
        yield _Tile(members.take(indices, axis=1), chunks[indices], masks, is_one_chunk)


def _search_tiles(
    fingerprints: DataFrame,
    masks: list[list[int]],
    bucket_rows: int,
    search: Callable[[_Tile], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Partition (``node``, ``fingerprint``, ``copies``) rows into tiles and materialize the ``search`` results for each.

    Tables are built and searched a few per pass, so shuffle disk usage does not grow with the number of tables.
    """
    unsigned_masks = np.array(masks, np.int64).view(np.uint64)
    lanes = _lanes(col("fingerprint"), 64 * len(masks[0]))
    fingerprints = fingerprints.select(
        "node",
        "copies",
        *[lanes[lane].alias(f"lane_{lane}") for lane in range(len(masks[0]))],
    )
    columns = fingerprints.columns

    def search_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table, _, low, high = (part.as_py() for part in key)
        for tile in _iter_tiles(
            pa.Table.from_batches(batches),
            columns,
            unsigned_masks[: table + 1],
            low == high,
        ):
            yield from map(pa.RecordBatch.from_pydict, search(tile))

    limit_arrow_batch_size(fingerprints.sparkSession)
    # Use a fixed partition count, since adaptive query execution cannot anticipate the fan-out of each row.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = array(F.count("*"), F.count("lane_0") - F.count(columns[-1]))
    fingerprints, (count, num_too_short) = store_with_metric(
        fingerprints.repartition(num_partitions, "node"), counts
    )
    if num_too_short > 1:
        raise ValueError(
            f"fingerprints of fewer than {64 * len(masks[0])} bits cannot be compared"
        )
    # Keep at least two partitions; with one, Spark would skip the shuffle and a single task would search all tables.
    fingerprints = fingerprints.dropna().coalesce(
        max(2, math.ceil(count / _FINGERPRINTS_PER_TASK))
    )
    passes = (
        range(len(masks))[start : start + _TABLES_PER_PASS]
        for start in range(0, len(masks), _TABLES_PER_PASS)
    )
    grouped_shards = (
        _group_shard_batches(fingerprints, count, unsigned_masks, tables, bucket_rows)
        for tables in passes
    )
    return union_all(
        store(shards.applyInArrow(search_shard, schema)) for shards in grouped_shards
    )


def find_pairs_within_radius(
    fingerprints: DataFrame,
    count: int,
    *,
    bits: int = BITS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Find all pairs of (``node``, ``fingerprint``) rows within Hamming distance ``radius``.

    ``count`` is the approximate row count. Each pair appears once, as ``node``, the greater ``other`` and ``distance``.
    A shard with more than ``bucket_rows`` rows is split into chunks, and each chunk pair is compared in its own task.
    """

    def emit_pairs(tile: _Tile) -> Iterator[dict]:
        for left, right, distances in tile.partners(radius):
            endpoints = tile.nodes[left], tile.nodes[right]
            yield {
                "node": np.minimum(*endpoints),
                "other": np.maximum(*endpoints),
                "distance": distances.astype(np.int32),
            }

    fingerprints = fingerprints.select(
        col("node").cast("bigint"), "fingerprint", lit(1).cast("bigint").alias("copies")
    )
    masks = build_table_masks(bits, radius, count)
    return _search_tiles(
        fingerprints,
        masks,
        bucket_rows,
        emit_pairs,
        "node bigint, other bigint, distance int",
    )


def _summarize_neighbours(tile: _Tile, radius: int) -> Iterator[dict]:
    """Yield each matched member's neighbour count (including copies) and its component's minimum node as ``other``.

    A cluster of near-duplicates therefore produces one row per member instead of one per pair, and most of the
    tables in which it collides emit the same edges.
    """
    neighbour_counts = np.zeros(len(tile.nodes), np.int64)
    roots = np.arange(len(tile.nodes))
    for left, right, _ in tile.partners(radius):
        np.add.at(neighbour_counts, left, tile.copies[right])
        np.add.at(neighbour_counts, right, tile.copies[left])
        while not np.array_equal(*(edge_roots := (roots[left], roots[right]))):
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    if len(matched := np.flatnonzero(neighbour_counts)):
        min_nodes = tile.nodes.copy()
        np.minimum.at(min_nodes, roots[matched], tile.nodes[matched])
        yield {
            "node": tile.nodes[matched],
            "other": min_nodes[roots[matched]],
            "nearby": neighbour_counts[matched],
        }


def with_neighbours(
    df: DataFrame,
    *,
    bits: int = BITS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``n_neighbours`` (other rows within the Hamming ``radius``) and ``class_id`` (the component's minimum id).

    Fingerprints are deduplicated first, so exact duplicates generate no pairs. Duplicate rows count as each other's
    neighbours, as do all wordless texts. A null fingerprint has no neighbours and no class, and null ids are ignored
    when choosing ``class_id``. Existing columns with these two names are replaced. ``df`` is read twice, so it should
    be materialized.
    """
    digits = named(fingerprint_column)
    fingerprints = df.select(
        digits.alias("fingerprint"), named(id_column).alias("id")
    ).where("fingerprint IS NOT NULL")
    fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    fingerprints, count = store_with_metric(
        fingerprints.withColumn("node", monotonically_increasing_id()), F.count("*")
    )
    masks = build_table_masks(bits, radius, count)
    search = functools.partial(_summarize_neighbours, radius=radius)
    matches = _search_tiles(
        fingerprints,
        masks,
        bucket_rows,
        search,
        "node bigint, other bigint, nearby bigint",
    )

    neighbour_counts = matches.groupBy("node").agg(F.sum("nearby").alias("nearby"))
    edges = matches.drop("nearby")
    components = with_component_minima(
        fingerprints.join(neighbour_counts.hint("merge"), "node", "left"),
        edges,
        class_id=col("id"),
    )
    n_neighbours = zeroifnull("nearby") + col("copies") - 1
    results = components.select(
        col("fingerprint").alias("key"), n_neighbours.alias("n_neighbours"), "class_id"
    )
    return join_results(df, digits, results, {"n_neighbours": lit(0)})
