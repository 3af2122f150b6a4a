"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks of a covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016) are built so that for
any ``radius`` bits that differ between two fingerprints, at least one mask excludes them all. Every pair within that
Hamming distance therefore shares a bucket, and the result is identical to an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName, top_k_per_group
from doorstep.llm.documents import row_key, materialize_lookup, text_or_empty
from doorstep.operators.graph import connected_components
from doorstep.sources.workspace import materialize

FINGERPRINT_BITS = 64

_SHINGLE_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Parameters for computing and matching SimHash fingerprints.

    ``bucket_size`` is the maximum number of fingerprints compared pairwise in one bucket. Larger buckets are split with
    additional masks, so it affects performance but never the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= 4:
            raise ValueError(
                "shingles need a word, and the radius must lie between 0 and 4"
            )
        if self.bucket_size < 2 ** (self.radius + 1):
            raise ValueError("a bucket must be allowed 2 ** (radius + 1) fingerprints")


def compute_simhash(
    text: ColumnOrName, config: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, so a tie gives 0. Words are split on
    ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the shingle size is a single shingle,
    and a null text or one without words has fingerprint zero. Texts are never truncated.
    """
    shingle_size = config.shingle_words
    seed = config.seed

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash_text(text.as_py(), shingle_size, seed) for text in texts],
            pa.int64(),
        )

    return simhash_udf(text_or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its ``fingerprint``, ``component_id`` and ``component_size`` in rows.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and the component id is the smallest id
    in the connected component. Rows with null or duplicate ids are matched by text as usual; a component with only null
    ids has a null id. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    fingerprint = compute_simhash(text_col, config).alias("bits")
    fingerprints = materialize(
        docs.select(F.col(id_col).alias("id"), fingerprint), "prints"
    )
    return fingerprints.join(
        _cluster_fingerprints(fingerprints, config), "bits", "left"
    ).select(
        F.col("id").alias(id_col),
        F.col("bits").alias("fingerprint"),
        F.coalesce("first", "id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, unchanged: the one with the smallest id, nulls last.

    Ties are broken by content hash, so duplicate rows collapse to one and the result is deterministic. All columns pass
    through regardless of name, and empty input returns no rows.
    """
    key = F.struct(
        docs[id_col].isNull().alias("nameless"),
        row_key(docs, id_col, text_col).alias("row"),
    )
    fingerprints = materialize(
        docs.select(key.alias("id"), compute_simhash(text_col, config).alias("bits")),
        "prints",
    )
    clustered = fingerprints.join(_cluster_fingerprints(fingerprints, config), "bits")
    key_counts = clustered.groupBy(
        "id", (F.col("id") == F.col("first")).alias("leads")
    ).count()
    duplicate_keys = materialize_lookup(
        key_counts.filter("NOT leads OR count > 1"), "surplus"
    )
    unique_docs = docs.join(duplicate_keys, key == duplicate_keys["id"], "left_anti")

    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = docs.join(tied_keys, key == tied_keys["id"], "left_semi")
    keyed_rows = tied_docs.select(key.alias("id"), F.struct("*").alias("row"))
    return unique_docs.union(
        top_k_per_group(keyed_rows, ["id"], [F.xxhash64(F.to_json("row"))], 1).select(
            "row.*"
        )
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build masks that all include ``fixed_mask``, such that any ``radius`` other bits are excluded by at least one.

    The free bits are assigned the nonzero ``radius + 1``-bit vectors round-robin, unit vectors first. Each vector also
    defines a mask: the bits whose assigned vector has an odd dot product with it. Any ``radius`` vectors have a common
    orthogonal vector, whose mask excludes all their bits. Masks are signed to match Spark's longs.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    masks = []
    for vector in vectors:
        mask_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        masks.append(
            fixed_mask
            | sum(
                -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
                for bit in mask_bits
            )
        )
    return masks


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``bits``.

    The edges form the same connected components as the full set of near-duplicate pairs. Each bucket emits at most one
    edge per member, however many of its members are near duplicates.
    """
    radius = config.radius

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            roots = members[
                _find_component_roots(
                    members, pc.list_parent_indices(batch["members"]).to_numpy(), radius
                )
            ]
            is_child = roots != members
            yield pa.record_batch({"a": roots[is_child], "b": members[is_child]})

    buckets = (
        _assign_buckets(fingerprints, config)
        .groupBy("mask", "bucket")
        .agg(F.collect_set("bits").alias("members"))
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select(
        F.sort_array("members").alias("members")
    )
    return candidate_buckets.mapInArrow(emit_edges, "a long, b long")


def _cluster_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Map each fingerprint in a multi-row component to the component's smallest id (``first``) and ``size``."""
    counts = materialize(
        fingerprints.groupBy("bits").agg(
            F.min("id").alias("id"), F.count("*").alias("rows")
        ),
        "copies",
    )
    components = connected_components(
        find_near_duplicate_edges(counts, config), "a", "b"
    ).selectExpr("node AS bits", "component")
    duplicates = counts.join(components, "bits", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    members = materialize(
        duplicates.withColumn("component", F.coalesce("component", "bits")), "members"
    )
    component_stats = members.groupBy("component").agg(
        F.min("id").alias("first"), F.sum("rows").alias("size")
    )
    members_with_stats = members.join(
        materialize_lookup(component_stats, "components"), "component"
    )
    return materialize_lookup(
        members_with_stats.select("bits", "first", "size"), "groups"
    )


def _assign_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign each fingerprint a ``mask`` and ``bucket`` for every LSH table it is in, splitting oversized buckets.

    The members of an oversized bucket agree on its masked bits, so a covering family over the remaining bits splits it
    without losing any near-duplicate pair. Each level fixes over half of those bits, so with the defaults no bucket at
    the third level can be oversized.
    """
    pending, masks, levels = (
        fingerprints.select("bits", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        child_mask_exprs = (
            f"{mask}L, array({'L, '.join(map(str, build_covering_masks(config.radius, mask)))}L)"
            for mask in masks
        )
        tables = pending.selectExpr(
            "bits", f"explode(map({', '.join(child_mask_exprs)})[mask]) AS mask"
        )
        entries = tables.withColumn("bucket", F.col("bits").bitwiseAND(F.col("mask")))
        sizes = entries.groupBy("mask", "bucket").count()
        can_split = (
            FINGERPRINT_BITS - F.bit_count("mask") >= config.bucket_size.bit_length()
        )
        oversized = materialize_lookup(
            sizes.filter((F.col("count") > config.bucket_size) & can_split),
            "full-buckets",
        )
        levels.append(entries.join(oversized, ["mask", "bucket"], "left_anti"))
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            pending = materialize(
                entries.join(oversized, ["mask", "bucket"], "left_semi"), "crowd"
            )
    return reduce(DataFrame.unionByName, levels)


def _find_component_roots(
    members: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Run union-find within each bucket and return, for each member, the lowest index in its component."""
    bits = members.view(np.uint64)
    parent = np.arange(len(bits))
    left = np.arange(len(bits))
    bucket_end = np.cumsum(np.bincount(bucket_ids))[bucket_ids]
    for offset in count(1):
        left = left[left + offset < bucket_end[left]]
        if not len(left):
            return parent
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        while len(matches := matches[parent[matches] != parent[matches + offset]]):
            roots = parent[matches], parent[matches + offset]
            parent[np.maximum(*roots)] = np.minimum(*roots)
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent


def _simhash_text(text: bytes, shingle_size: int, seed: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + _SHINGLE_BATCH_SIZE]
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
