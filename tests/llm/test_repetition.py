"""Repetition counts match a reference implementation, and the rules reject only repetitive texts."""

import random
from collections import Counter

import pytest

from doorstep.llm.queries import repetition_quality
from doorstep.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
)
from doorstep.sources.tables import read_input
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
    sample_texts,
    split_words,
)


def words_in_repeated_ngrams(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return [
        words[i]
        for i in {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
    ]


def reference_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = len("".join(words))
    n_repeat_words = len(words_in_repeated_ngrams(words, 5))
    line_chars = len("".join(lines))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
        "dup_line_share": (line_chars - len("".join(set(lines)))) / max(line_chars, 1),
        **{
            f"dup_{n}gram_share": len("".join(words_in_repeated_ngrams(words, n)))
            / max(word_chars, 1)
            for n in (2, 3, 5, 10)
        },
    }


def test_counts_match_reference(spark, small_tables):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "É#\t", "\n", "\r\n", " "], k=size))
        for size in range(0, 600, 7)
    ]
    multi_chunk_text = " ".join(
        make_unique_words(1, 140_000) + make_unique_words(1, 50)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        multi_chunk_text,
        *random_texts,
        *sample_texts(small_tables),
    ]
    for row, text in zip(
        collect_sorted_by_id(
            evaluate_repetition(make_documents(spark, texts).coalesce(1))
        ),
        texts,
        strict=True,
    ):
        expected = reference_counts(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def test_each_rule_reports_its_reason_and_values_at_threshold_pass(spark):
    phrase = make_unique_words(2, 5)
    cases = {
        " ".join(make_unique_words(1, 9)): "few_words",
        " ".join(make_unique_words(1, 10)): None,
        " ".join(phrase + make_unique_words(3, 39) + phrase): "repeat_words",
        " ".join(phrase + make_unique_words(3, 40) + phrase): None,
        "\nRead more\n".join(make_unique_words(4, 12)): "dup_line_share",
        " ".join(
            f"{word} {word} {word}" for word in make_unique_words(5, 10)
        ): "dup_2gram_share",
    }
    docs = make_documents(spark, list(cases))
    assert [
        row["reason"] for row in collect_sorted_by_id(evaluate_repetition(docs))
    ] == list(cases.values())
    assert [row["doc_id"] for row in collect_sorted_by_id(drop_repetitive(docs))] == [
        1,
        3,
    ]


def test_coverage_rules_keep_high_quality_documents(spark, medium_tables):
    labelled_df = repetition_quality(spark, medium_tables).join(
        read_input(spark, medium_tables, "labels"), "doc_id"
    )
    assert labelled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()


def test_rejects_ngram_size_of_one():
    with pytest.raises(ValueError, match="two words"):
        RepetitionRules(max_ngram_share={1: 0.5})
