"""Quality filters that reject repetitive text.

Repetition is measured as the fraction of a text's characters in duplicate word n-grams and duplicate lines (after Rae
et al., "Scaling language models", 2021, appendix A). Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import to_byte_buffer, isin_bytes, iter_text_chunks
from doorstep.llm.documents import text_or_empty

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_BASE_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in repeated
    5-grams. ``max_ngram_share`` caps, for each n-gram size, the fraction of word characters in repeated n-grams,
    including first occurrences; short n-grams recur in any long text, so their thresholds are higher.
    ``max_line_share`` caps the fraction of characters in lines that duplicate an earlier line.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.8, 3: 0.6, 5: 0.3, 10: 0.25}
    )
    max_line_share: float = 0.3

    def __post_init__(self) -> None:
        if min(self.max_ngram_share, default=2) < 2:
            raise ValueError("n-grams must have at least two words")


def evaluate_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its counts, ``base_failed``, ``kept``, first failed rule and repetition ratios.

    Words are split on ASCII whitespace and compared without normalization. A null or empty text has all-zero metrics
    and fails the base rules. A ratio equal to its threshold passes. Texts are never truncated, and duplicate rows and
    null ids are evaluated normally. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    counts_df = docs.select(
        F.col(id_col).alias("id"),
        _compute_repetition_counts(text_col, rules).alias("counts"),
    )
    counts = F.col("counts")
    reason = _first_failed_rule(counts, rules)
    return counts_df.select(
        F.col("id").alias(id_col),
        *(counts[name].alias(name) for name in _BASE_COUNT_FIELDS),
        _first_failed_base_rule(counts, rules).isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *(ratio.alias(name) for name, ratio, _ in _iter_ratio_checks(counts, rules)),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition`, unchanged.

    All columns pass through regardless of name, and empty input returns no rows.
    """
    return docs.filter(
        _first_failed_rule(_compute_repetition_counts(text_col, rules), rules).isNull()
    )


def _first_failed_base_rule(counts: Column, rules: RepetitionRules) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    return F.when(counts["n_words"] < rules.min_words, "few_words").when(
        too_repetitive, "repeat_words"
    )


def _first_failed_rule(counts: Column, rules: RepetitionRules) -> Column:
    violations = (
        F.when(ratio > threshold, name)
        for name, ratio, threshold in _iter_ratio_checks(counts, rules)
    )
    return F.coalesce(_first_failed_base_rule(counts, rules), *violations)


def _iter_ratio_checks(
    counts: Column, rules: RepetitionRules
) -> Iterator[tuple[str, Column, float]]:
    """Yield the name, value and threshold of each repetition ratio."""
    yield "dup_line_share", counts["dup_line_chars"] / F.greatest(
        counts["line_chars"], F.lit(1)
    ), rules.max_line_share
    for n, threshold in sorted(rules.max_ngram_share.items()):
        yield f"dup_{n}gram_share", counts[f"dup_{n}gram_chars"] / F.greatest(
            counts["word_chars"], F.lit(1)
        ), threshold


def _compute_repetition_counts(text_col: str, rules: RepetitionRules) -> Column:
    ngram_sizes = {REPEAT_WINDOW, *rules.max_ngram_share}
    names = [
        *_BASE_COUNT_FIELDS,
        "line_chars",
        "dup_line_chars",
        *(f"dup_{n}gram_chars" for n in sorted(ngram_sizes)),
    ]

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def repetition_counts_udf(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            _compute_word_stats(texts[rows], ngram_sizes)
            | _compute_line_stats(texts[rows])
            for rows in iter_text_chunks(texts)
        ]
        columns = [
            np.concatenate([stats[name] for stats in chunk_stats]).astype(np.int64)
            for name in names
        ]
        return pa.StructArray.from_arrays(columns, names)

    return repetition_counts_udf(text_or_empty(text_col))


def _compute_word_stats(
    texts: pa.Array, ngram_sizes: set[int]
) -> dict[str, np.ndarray]:
    row_ids, word_ids, word_lengths = _dictionary_encode(
        pc.ascii_split_whitespace(texts)
    )
    data, offsets = to_byte_buffer(texts)
    counts = {
        "n_words": np.bincount(row_ids, minlength=len(texts)),
        "word_chars": np.bincount(row_ids, word_lengths, len(texts)),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(isin_bytes(data, SYMBOLS)), offsets)
        ),
    }
    for n, positions in _find_repeated_ngram_positions(row_ids, word_ids, ngram_sizes):
        counts[f"dup_{n}gram_chars"] = np.bincount(
            row_ids[positions], word_lengths[positions], len(texts)
        )
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = np.bincount(
                row_ids[positions], minlength=len(texts)
            )
    return counts


def _find_repeated_ngram_positions(
    row_ids: np.ndarray, word_ids: np.ndarray, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the positions of words in n-grams that occur more than once in the same text.

    Each n-gram's rolling hash extends the hash of its first n - 1 words and is seeded with the text's row index. Only a
    repeated n-gram can be the prefix of a longer repeated one, so the others are pruned as n grows.
    """
    word_hashes = _splitmix64(2 * word_ids + 1)
    starts = np.arange(len(word_ids))
    hashes = _splitmix64(2 * row_ids) * _HASH_MULTIPLIER + word_hashes
    words_left = np.cumsum(np.bincount(row_ids))[row_ids] - starts
    for n in range(2, max(ngram_sizes) + 1):
        in_bounds = words_left[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_MULTIPLIER + word_hashes[starts + n - 1]
        _, ngram_ids, occurrences = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = occurrences[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        if n in ngram_sizes:
            covered = np.zeros(len(word_ids), bool)
            for offset in range(n):
                covered[starts + offset] = True
            yield n, np.flatnonzero(covered)


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    row_ids, line_ids, line_lengths = _dictionary_encode(pc.split_pattern(texts, "\n"))
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[
        np.unique(row_ids * len(line_ids) + line_ids, return_index=True)[1]
    ] = False
    return {
        "line_chars": np.bincount(row_ids, line_lengths, len(texts)),
        "n_dup_lines": np.bincount(row_ids[is_duplicate], minlength=len(texts)),
        "dup_line_chars": np.bincount(
            row_ids[is_duplicate], line_lengths[is_duplicate], len(texts)
        ),
    }


def _dictionary_encode(split_texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, dictionary index and character length of each non-blank token (word or line)."""
    tokens = split_texts.flatten()
    non_blank = pc.and_not(pc.not_equal(tokens, ""), pc.ascii_is_space(tokens))
    tokens = tokens.filter(non_blank)
    row_ids = pc.list_parent_indices(split_texts).filter(non_blank)
    columns = row_ids, tokens.dictionary_encode().indices, pc.utf8_length(tokens)
    return tuple(column.to_numpy().astype(np.int64) for column in columns)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash small integers to 64 bits with the SplitMix64 finalizer."""
    bits = values.astype(np.uint64) + _HASH_MULTIPLIER
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
