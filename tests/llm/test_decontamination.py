"""Test benchmark overlap detection against a brute-force search over all alignments."""

import random
import re

import pytest

from doorstep.llm import decontamination
from doorstep.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contaminated,
)
from doorstep.llm.queries import benchmark_contamination
from doorstep.sources.tables import read_input
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
    sample_texts,
)


def brute_force_match_count(words: list[str], items: list[list[str]]) -> int:
    matched_positions = set()
    for item in (item for item in items if len(item) >= 8):
        for offset in range(-len(item), len(words)):
            equal_positions = [
                pos
                for pos in range(len(words))
                if 0 <= pos - offset < len(item) and words[pos] == item[pos - offset]
            ]
            for start in equal_positions:
                window = [pos for pos in equal_positions if start <= pos < start + 13]
                if len(window) >= min(11, len(item)):
                    matched_positions.update(window)
    return len(matched_positions)


@pytest.mark.parametrize("filter_slots", [1, 1 << 22])
def test_overlaps_match_brute_force(spark, like_a_cluster, filter_slots):
    rng = random.Random(3)
    items = [
        rng.choices("abcde", k=length) for length in (3, 7, 8, 10, 11, 12, 13, 20, 40)
    ] + [["a"] * 15]
    texts = []
    for item in items * 15:
        mutated_words = [
            word if rng.random() > 0.15 else "z"
            for word in item[rng.choice([0, 0, 2]) :]
        ]
        texts.append(
            rng.choices("abcde", k=rng.choice([0, 1, 9]))
            + mutated_words
            + rng.choices("ab", k=rng.choice([0, 6]))
        )
    docs_df, benchmark_df = (
        make_documents(spark, [" ".join(words) for words in corpus])
        for corpus in (texts, items * 2)
    )

    rows = collect_sorted_by_id(
        flag_contaminated(docs_df, benchmark_df, SpacedSeeds(filter_slots=filter_slots))
    )
    expected = [brute_force_match_count(words, items) for words in texts]
    assert [row["matched_words"] for row in rows] == expected
    assert [row["contaminated"] for row in rows] == [count > 0 for count in expected]
    assert 30 < sum(count > 0 for count in expected) < 120


def test_detection_tolerates_case_punctuation_and_word_substitutions(spark):
    item = make_unique_words(1, 30)
    cases = {
        ",\n".join(item).upper(): True,
        " ".join(
            "other" if pos % 5 == 4 else word for pos, word in enumerate(item)
        ): True,
        " ".join(make_unique_words(2, 60_000) + item[:13]): True,
        " ".join(
            make_unique_words(3, 20) + item[:10] + make_unique_words(4, 20)
        ): False,
        " ".join(reversed(item)): False,
        **dict.fromkeys(EDGE_CASE_TEXTS, False),
    }
    docs_df = make_documents(spark, list(cases))
    benchmark_df = make_documents(spark, [" ".join(item), None, "", "one"])
    assert [
        row["contaminated"]
        for row in collect_sorted_by_id(flag_contaminated(docs_df, benchmark_df))
    ] == list(cases.values())
    assert [
        row["text"]
        for row in collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df))
    ] == [t for t in cases if not cases[t]]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(cases)


def test_flags_sample_documents_containing_benchmark_items(spark, medium_tables):
    items = [
        row.text for row in read_input(spark, medium_tables, "benchmark").collect()
    ]
    expected_flags = [
        any(item in text or item.upper() in text for item in items)
        for text in sample_texts(medium_tables)
    ]
    assert any(expected_flags)
    assert [
        row["contaminated"]
        for row in collect_sorted_by_id(benchmark_contamination(spark, medium_tables))
    ] == expected_flags


def test_overlap_plan_has_no_python_udfs_or_text_shuffles(
    spark, like_a_cluster, small_tables
):
    docs_df, benchmark_df = (
        read_input(spark, small_tables, name) for name in ("documents", "benchmark")
    )
    plan = physical_plan(
        decontamination._find_overlaps(
            docs_df, docs_df["doc_id"], "text", benchmark_df, "text", SpacedSeeds()
        )
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"\) Exchange\nInput .*\b(text|words|padded|hashes)#", plan)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))
