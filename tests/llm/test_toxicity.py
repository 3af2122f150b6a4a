"""The toxicity language models are valid Kneser-Ney models, and their scores generalize to held-out documents."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from doorstep.llm import toxicity
from doorstep.llm.queries import toxicity_scores
from doorstep.llm.toxicity import CLASSES, KneserNeyConfig, fit_toxicity
from doorstep.sources.tables import read_input
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
)
from tests.tables import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def fit_reference_models(examples: list[tuple[str, int]], discount: float = 0.75):
    """Fit interpolated Kneser-Ney per class, with a shared base distribution that counts the classes containing each word."""
    bigram_counts = [Counter(), Counter()]
    for text, label in examples:
        bigram_counts[label].update(pairwise(["^", *text.split()]))
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    shared_counts = Counter(word for counts in continuation_counts for word in counts)

    def interpolate(counts: Counter, word: str, lower_order_prob: float) -> float:
        return (
            (
                max(counts[word] - discount, 0)
                + discount * len(counts) * lower_order_prob
            )
            / counts.total()
            if counts
            else lower_order_prob
        )

    def probability(label: int, previous: str, word: str) -> float:
        next_word_counts = Counter(
            {
                next_word: count
                for (context, next_word), count in bigram_counts[label].items()
                if context == previous
            }
        )
        base_prob = interpolate(shared_counts, word, 1 / (len(shared_counts) + 1))
        return interpolate(
            next_word_counts,
            word,
            interpolate(continuation_counts[label], word, base_prob),
        )

    return probability


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    """Return synthetic (text, label) pairs in which x and y represent toxic words."""
    rng = random.Random(7)
    return [
        (
            " ".join(rng.choices("abcdxy" if n % 3 == 0 else "abcde", k=14)),
            int(n % 3 == 0),
        )
        for n in range(90)
    ]


def fit_models(spark, examples, **config_kwargs):
    labels = make_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return fit_toxicity(
        make_documents(spark, [text for text, _ in examples]),
        labels,
        KneserNeyConfig(**config_kwargs),
    )


def likelihoods(spark, models, texts: list[str]) -> dict[str, list[float]]:
    texts_df = make_df(spark, list(zip(texts, texts)), "key string, text string")
    return {
        text: mean_log_probs
        for text, *mean_log_probs in collect_sorted_tuples(
            models.log_likelihoods(texts_df)
        )
    }


def test_unpruned_models_match_reference_kneser_ney(spark, examples):
    # Distinct five-word texts cannot share a six-word shingle, so none is dropped as a near duplicate.
    short_examples = sorted({(text[:9], label) for text, label in examples})
    texts = ["a b x y", "e e new a", "new"]
    probability = fit_reference_models(short_examples)
    models = fit_models(spark, short_examples, min_evidence=0).models
    for text, mean_log_probs in likelihoods(spark, models, texts).items():
        bigrams = list(pairwise(["^", *text.split()]))
        totals = [
            sum(math.log(probability(label, *bigram)) for bigram in bigrams)
            for label in (0, 1)
        ]
        assert mean_log_probs == pytest.approx(
            [total / len(bigrams) for total in totals]
        )


def test_pruned_probabilities_sum_to_one_and_scores_depend_only_on_text(
    spark, examples
):
    model = fit_models(
        spark, [*examples, (None, 1), ("x x x", None), ("", 0), examples[0]]
    )
    texts = [f"{prefix}{word}" for prefix in ("", "x ") for word in [*"abcdexy", "new"]]
    mean_log_probs = likelihoods(spark, model.models, texts)
    for k in range(len(CLASSES)):
        assert sum(
            math.exp(row[k]) for text, row in mean_log_probs.items() if " " not in text
        ) == pytest.approx(1)
        log_probs_given_x = (
            2 * row[k] - mean_log_probs["x"][k]
            for text, row in mean_log_probs.items()
            if " " in text
        )
        assert sum(map(math.exp, log_probs_given_x)) == pytest.approx(1)

    rows = collect_sorted_by_id(
        model.score(
            make_documents(
                spark,
                ["A, x! b Y", "a x b y", "a e b e", "a e " * 40_000, *EDGE_CASE_TEXTS],
            )
        )
    )
    assert [row["predicted"] for row in rows[:4]] == [1, 1, 0, 0] and rows[0][
        "score"
    ] == rows[1]["score"]
    assert [row["score"] for row in rows[4:7]] == [0, 0, 0]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, sample_folder):
    input_dir = f"{sample_folder}/sf0.1"
    rows = collect_sorted_by_id(
        toxicity_scores(spark, input_dir).join(
            read_input(spark, input_dir, "labels"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, small_tables, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_input(spark, small_tables, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_input(spark, small_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        [
            row["score"]
            for row in collect_sorted_by_id(toxicity_scores(spark, str(input_dir)))
        ]
        for input_dir in (small_tables, tmp_path)
    )
    assert after == pytest.approx(before)


def test_training_sample_respects_per_class_size_limit(spark):
    docs = make_documents(
        spark, [" ".join(make_unique_words(seed, 50)) for seed in range(400)]
    )
    labels = docs.select("doc_id", (F.col("doc_id") < 10).alias("toxic"))
    sample_df = toxicity._sample_training_data(
        docs, labels, 40_000, "doc_id", "text", "toxic"
    )
    (_, non_toxic_chars), (_, toxic_chars) = collect_sorted_tuples(
        sample_df.groupBy("key.toxic").agg(F.sum(F.length("text")))
    )
    assert 35_000 < non_toxic_chars <= 40_000 and toxic_chars == 10 * 399


def test_training_sample_drops_most_near_duplicates(spark):
    base_words = make_unique_words(1, 400)
    docs = make_documents(
        spark, [" ".join([*base_words, f"variant{i}"]) for i in range(200)]
    )
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert (
        1
        <= toxicity._sample_training_data(
            docs, labels, 10**9, "doc_id", "text", "toxic"
        ).count()
        <= 2
    )


@pytest.mark.parametrize("label", [0, None])
def test_predicts_non_toxic_without_toxic_training_examples(spark, label):
    scores_df = fit_models(spark, [("a b", label), ("c d", label)]).score(
        make_documents(spark, ["a b", "x"])
    )
    assert [row["predicted"] for row in collect_sorted_by_id(scores_df)] == [0, 0]
