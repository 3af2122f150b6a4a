"""Count byte-level BPE tokens without generating token ids.

Each pre-token starts with one symbol per byte, and every merge reduces the symbol count by one. Counting therefore
needs only the merge ranks, not the vocabulary. No shuffle is required.
"""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from doorstep.llm.batches import prefix_sum, iter_text_chunks
from doorstep.llm.documents import text_or_empty
from doorstep.llm.segments import (
    SegmentCache,
    read_vocabulary,
    bytes_to_unicode,
    split_segments,
)

MergeRanks = Mapping[tuple[str, str], int]


def count_tokens(
    docs: DataFrame,
    path: str | Path,
    limit: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each input row.

    ``path`` is a byte-level BPE file from the tokenizers library, and the counts match that library's: no tokens are
    added or truncated, and a special token that appears literally in a text counts as one. Null and empty texts have
    zero bytes and tokens, texts of any length are counted in full, and duplicate rows and null ids get no special
    handling. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    ranks, special_tokens = _read_merges(path)
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    segment_cache = SegmentCache(
        docs.sparkSession, (pre_tokenizer, ranks), _count_segment_tokens, pa.int64()
    )

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = [
            _count_batch_tokens(texts[chunk], segment_cache, special_tokens)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(counts))

    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    counts_df = texts.select(
        F.col("id").alias(id_col), n_bytes, token_count("text").alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def count_merges(pre_token: str, ranks: MergeRanks) -> int:
    """Count the BPE merges in a pre-token encoded as one character per byte, in O(n log n) time.

    Symbols are stored in a doubly linked list, and adjacent pairs in a min-heap ordered by rank, with ties broken by
    leftmost position. Stale entries, whose symbols have changed since they were pushed, are skipped.
    """
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(pre_token)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel node adjacent to both the head and the tail.
    symbols = [*pre_token, None]
    next_indices = list(range(1, len(symbols)))
    prev_indices = list(range(-1, len(pre_token)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := ranks.get((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _count_batch_tokens(
    texts: pa.Array, segment_cache: SegmentCache, special_tokens: list[str]
) -> np.ndarray:
    if special_tokens:
        spans = pc.split_pattern_regex(
            texts,
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True))),
        )
        counts_with_separator = (
            _count_batch_tokens(spans.flatten(), segment_cache, []) + 1
        )
        return np.diff(prefix_sum(counts_with_separator)[spans.offsets.to_numpy()]) - 1
    segments, offsets = split_segments(texts)
    return np.diff(prefix_sum(segment_cache.answers(segments).to_numpy())[offsets])


def _count_segment_tokens(
    model: tuple[pre_tokenizers.PreTokenizer, MergeRanks], segment: str
) -> int:
    pre_tokenizer, ranks = model
    if segment.removeprefix(" ").isalpha():
        pre_tokens = [bytes_to_unicode(segment.encode())]
    else:
        pre_tokens = [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(segment)
        ]
    return sum(
        [len(pre_token) - count_merges(pre_token, ranks) for pre_token in pre_tokens]
    )


def _read_merges(path: str | Path) -> tuple[MergeRanks, list[str]]:
    """Read a tokenizer file's merge ranks and special tokens, rejecting settings that would give incorrect counts."""
    config = json.loads(read_vocabulary(path))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    pairs = (
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    )
    return {pair: rank for rank, pair in enumerate(pairs)}, [
        token["content"] for token in added_tokens
    ]
