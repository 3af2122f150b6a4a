"""Token IDs match tiktoken, token counts match the tokenizers library, and decoding round-trips the text."""

import base64
import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doorstep.llm.byte_bpe import ByteBpe
from doorstep.llm.queries import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    bpe_round_trip,
    token_counts,
)
from doorstep.llm.segments import resolve_tokenizer_path
from doorstep.llm.token_counts import count_merges, count_tokens
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
    sample_texts,
)
from tests.tables import make_df

# Pre-tokenization regex used with the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def corpus(spark, small_tables, tmp_path_factory) -> tuple[str, list]:
    """Write documents covering tokenization boundary cases and return their directory and texts."""
    rng = random.Random(4)
    fragments = [
        *" \n\t\r'sre.,1é²中\u00a0\u2028\x1c\U0001f3e0",
        "  ",
        "the",
        "ll",
        "aaa",
        "<|endoftext|>",
        "\u088f",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ".join(make_unique_words(1, 2_000) * 80),
        *sample_texts(small_tables),
    ]
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    make_documents(spark, texts).coalesce(1).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return corpus_dir, [text or "" for text in texts]


@pytest.fixture(scope="module")
def tokenizer(spark) -> ByteBpe:
    return ByteBpe.from_ranks(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus):
    corpus_dir, texts = corpus
    lines = resolve_tokenizer_path(ENCODING_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, text in zip(
        collect_sorted_by_id(bpe_round_trip(spark, corpus_dir)), texts, strict=True
    ):
        ids = encoding.encode_ordinary(text)
        assert (row["n_tokens"], row["covered_chars"]) == (len(ids), len(text))
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_offsets_match_tokenizers_library(spark, corpus, tokenizer):
    texts = corpus[1][:300]
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(COUNTING_VOCABULARY))
    )
    reference_tokenizer.encode_special_tokens = True
    for row, text in zip(
        collect_sorted_by_id(tokenizer.encode(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        encoded = reference_tokenizer.encode(text, add_special_tokens=False)
        assert (row["ids"], list(zip(row["starts"], row["ends"]))) == (
            encoded.ids,
            encoded.offsets,
        )
        assert row["packed"] == struct.pack(f"<{len(encoded)}I", *encoded.ids)


def test_decode_joins_multi_token_character_and_replaces_truncated_utf8(
    spark, tokenizer
):
    encoded_df = tokenizer.encode(make_documents(spark, ["a\U0001f3e0"]))
    decoded_df = encoded_df.select(
        tokenizer.decode("ids"), tokenizer.decode(F.slice("ids", 1, 2))
    ).toDF("whole", "cut")
    assert collect_sorted_tuples(decoded_df) == [("a\U0001f3e0", "a\ufffd")]


def test_decode_handles_null_and_unknown_ids(spark, tokenizer):
    ids_df = make_df(
        spark,
        [(0, None), (1, []), (2, [64, None, -1, 10**9, 65])],
        "row int, ids array<int>",
    )
    assert collect_sorted_tuples(ids_df.select("row", tokenizer.decode("ids"))) == [
        (0, ""),
        (1, ""),
        (2, "a\ufffd\ufffd\ufffdb"),
    ]


def test_token_counts_match_tokenizers_library(spark, corpus):
    corpus_dir, texts = corpus
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(COUNTING_VOCABULARY))
    )
    counts = [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]
    expected = [
        (i, len(text.encode()), count, count > 512)
        for i, (text, count) in enumerate(zip(texts, counts))
    ]
    assert collect_sorted_tuples(token_counts(spark, corpus_dir)) == expected


def test_token_limit_is_inclusive(spark):
    counts_df = count_tokens(
        make_documents(spark, ["a b", "a b c"]),
        resolve_tokenizer_path(COUNTING_VOCABULARY),
        limit=2,
    )
    assert [row["over_limit"] for row in collect_sorted_by_id(counts_df)] == [
        False,
        True,
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("aa", "b"): 1}) == 1
    assert count_merges("aaaa", {("a", "a"): 0, ("aa", "aa"): 1}) == 3
    assert count_merges("", {}) == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
