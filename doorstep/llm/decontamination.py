"""Benchmark contamination detection with spaced seeds, using only DataFrame functions.

A seed is the hash of the words that a fixed mask selects from a short span of text. Skipped positions are wildcards,
so a passage still shares seeds with its source after some words are substituted. Each seed match is then verified
against its context words (Burkhardt and Kärkkäinen, "Better filtering with gapped q-grams", 2003).

The search scans the corpus once and does not shuffle document text. A Bloom filter of the benchmark's seeds, bounded
in size regardless of the benchmark, discards nearly all corpus seeds map-side.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.documents import tokenize_lowercase, row_key, materialize_lookup
from doorstep.sources.workspace import materialize

_BLOOM_BITS_EXPR = "(shiftleft(1L, int(seed >> 40)) | shiftleft(1L, int(seed >> 46)) | shiftleft(1L, int(seed >> 52)))"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks used to detect overlaps.

    An overlap is a ``window`` of words that matches a benchmark item with at most ``substitutions`` mismatches;
    positions past the end of either text count as mismatches. An item too short for that must match in full and have
    at least as many words as the longest mask. Masks that could miss an overlap raise ``ValueError``.

    ``filter_slots`` caps the size of the broadcast Bloom filter, at 64 bits per slot. One slot per two benchmark
    words keeps the false positive rate low; fewer slots slow the job down but never change its result.
    """

    masks: tuple[str, ...] = ("11101011", "11001111")
    window: int = 13
    substitutions: int = 2
    filter_slots: int = 1 << 22

    def __post_init__(self) -> None:
        if not (
            self.masks
            and max(map(len, self.masks)) <= self.window <= 32
            and self.substitutions < self.window
        ):
            raise ValueError(
                "masks and substitutions must fit in the window, which has at most 32 words"
            )
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def surroundings(self) -> range:
        """Word offsets, relative to a seed's first word, that a window containing the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    benchmark_col: str = "text",
) -> DataFrame:
    """Return a ``contaminated`` flag and the overlapping word count, ``matched_words``, for each input row.

    Words are lowercased alphanumeric runs, so matching ignores punctuation and whitespace. Null and empty texts on
    either side never match, and an empty benchmark flags no documents. Texts are never truncated. Duplicate
    benchmark items count once, and rows with null or duplicate ids are evaluated on their own text.
    Other columns are ignored regardless of their names, and empty input produces empty output.
    """
    key = row_key(docs, id_col, text_col)
    overlaps_df = materialize_lookup(
        _find_overlaps(docs, key, text_col, benchmark, benchmark_col, seeds), "overlaps"
    )
    keys_df = docs.select(key.alias("key"))
    return keys_df.join(overlaps_df, "key", "left").select(
        F.col("key.id").alias(id_col),
        F.col("matched_words").isNotNull().alias("contaminated"),
        F.zeroifnull("matched_words").alias("matched_words"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    benchmark_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged.

    All columns pass through regardless of their names, and empty input produces empty output.
    """
    key = row_key(docs, id_col, text_col)
    overlaps_df = materialize_lookup(
        _find_overlaps(docs, key, text_col, benchmark, benchmark_col, seeds), "overlaps"
    )
    return docs.join(overlaps_df, key == overlaps_df["key"], "left_anti")


def _find_overlaps(
    docs: DataFrame,
    key: Column,
    text_col: str,
    benchmark: DataFrame,
    benchmark_col: str,
    seeds: SpacedSeeds,
) -> DataFrame:
    """Return the ``key`` and ``matched_words`` count of each document that overlaps the benchmark."""
    index_df = materialize(
        _build_benchmark_index(benchmark, benchmark_col, seeds), "benchmark-seeds"
    )
    corpus_seeds_df = _explode_seeds(
        docs.select(key.alias("key"), tokenize_lowercase(text_col).alias("words")),
        seeds,
    )
    candidates_df = _apply_bloom_filter(corpus_seeds_df, index_df, seeds.filter_slots)
    hits_df = candidates_df.select(
        "key", "place", "seed", _get_context_words(seeds).alias("around")
    ).join(index_df, "seed")

    # Bit i of the `equal` column is set if both sides have the same word at position i of the seed's context.
    positions = range(len(seeds.surroundings))
    match_expr = "aggregate(reverse(zip_with(around, item_around, (a, b) -> if(a = b, 1, 0))), 0L, (n, bit) -> 2 * n + bit)"
    windows = ", ".join(
        f"{((1 << seeds.window) - 1) << i}L"
        for i in positions[: len(positions) - seeds.window + 1]
    )
    compared_df = hits_df.selectExpr("key", "place", "needed", f"{match_expr} AS equal")
    verified_df = compared_df.selectExpr(
        "*", f"explode(array({windows})) AS span"
    ).filter("bit_count(equal & span) >= needed")
    exploded_df = verified_df.selectExpr(
        "*", f"explode(sequence(0, {positions[-1]})) AS at"
    )
    matched_df = exploded_df.filter("getbit(equal & span, at) = 1")
    return matched_df.groupBy("key").agg(
        F.count_distinct(F.col("place") + F.col("at")).alias("matched_words")
    )


def _build_benchmark_index(
    benchmark: DataFrame, text_col: str, seeds: SpacedSeeds
) -> DataFrame:
    """Index seeds with their context words, deduplicated so that a passage shared by many items is joined once."""
    items_df = benchmark.select(tokenize_lowercase(text_col).alias("words"))
    seeds_df = _explode_seeds(
        items_df.filter(F.size("words") >= max(map(len, seeds.masks))), seeds
    )
    min_matches = F.least(F.size("words"), F.lit(seeds.window - seeds.substitutions))
    return seeds_df.select(
        "seed",
        _get_context_words(seeds).alias("item_around"),
        min_matches.alias("needed"),
    ).distinct()


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Emit a row with ``place`` and ``seed`` for each mask at every word position where it fits."""
    hash_exprs = []
    for mask_id, mask in enumerate(seeds.masks):
        hash_args = ", ".join(
            f"hashes[place + {offset}]" for offset in _get_mask_offsets(mask)
        )
        hash_exprs.append(
            f"if(place + {len(mask)} <= size(hashes), xxhash64({mask_id}, {hash_args}), NULL)"
        )
    padded = F.concat(
        F.array_repeat(F.lit(None).cast("string"), -seeds.surroundings.start), "words"
    )
    hashed_df = df.withColumns(
        {
            "hashes": F.transform("words", lambda word: F.xxhash64(word)),
            "padded": padded,
        }
    )
    # With plain posexplode, the optimizer would infer a filter that tokenizes each text again.
    exploded_df = hashed_df.select(
        "*", F.posexplode_outer("hashes").alias("place", "first")
    )
    return exploded_df.selectExpr(
        "*", f"explode(array({', '.join(hash_exprs)})) AS seed"
    ).filter("seed IS NOT NULL")


def _apply_bloom_filter(
    corpus_seeds_df: DataFrame, index_df: DataFrame, num_slots: int
) -> DataFrame:
    slot = F.pmod("seed", F.lit(num_slots))
    bloom_df = index_df.groupBy(slot.alias("slot")).agg(
        F.bit_or(F.expr(_BLOOM_BITS_EXPR)).alias("bits")
    )
    all_bits_set = F.expr(f"bits & {_BLOOM_BITS_EXPR} = {_BLOOM_BITS_EXPR}")
    return corpus_seeds_df.join(
        F.broadcast(bloom_df), (slot == F.col("slot")) & all_bits_set, "left_semi"
    )


def _get_context_words(seeds: SpacedSeeds) -> Column:
    return F.slice("padded", F.col("place") + 1, len(seeds.surroundings))
