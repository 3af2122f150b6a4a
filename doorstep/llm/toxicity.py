"""Score toxicity by comparing two Kneser-Ney bigram models, one trained on toxic texts and one on ordinary texts.

Each class has a bigram level and a unigram level, and both classes back off to a third level of shared counts. Each
level retains an n-gram's discounted count and contributes one occurrence to the next as its continuation count. An
n-gram that is too rare to distinguish the classes is pruned and contributes its full count instead (revised Kneser
pruning; Siivola, Hirsimäki and Virpioja, 2007). Pruned counts end up in the shared level, where they carry equal weight
for both classes, so that a text's many rare words do not outweigh its few discriminative ones.

Counts and models are Spark tables. Scoring joins each word to them and pre-aggregates per text before any shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.frames import top_k_per_group
from doorstep.llm.documents import tokenize_lowercase, row_key, materialize_lookup
from doorstep.sources.workspace import materialize

CLASSES = ("ordinary", "toxic")

# Each sampled text counts as at least this many bytes, so the byte budget also caps the row count.
_MIN_TEXT_BYTES = 256
_BANDS_PER_HALVING = 16


@dataclass(frozen=True)
class KneserNeyConfig:
    """Training parameters for the language models.

    Training uses a random sample of at most ``max_class_bytes`` of distinct text per class, or all the text if it fits.
    An n-gram keeps class-specific counts if the G-statistic of its per-class document frequencies is at least
    ``min_evidence``; 0 gives standard interpolated Kneser-Ney.
    """

    discount: float = 0.75
    min_evidence: float = 15.0
    max_class_bytes: int = 64_000_000

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1:
            raise ValueError("the discount must lie strictly between 0 and 1")


@dataclass(frozen=True)
class LanguageModels:
    """Bigram models for both classes. Each table has one column per class, and words are stored as 64-bit hashes.

    The probability of a word is ``pairs(previous, word) + contexts(previous) * words(word)``. A missing bigram defaults
    to 0, a missing context to 1, and an out-of-vocabulary word to the probability in ``unknown``.
    """

    pairs: DataFrame
    contexts: DataFrame
    words: DataFrame
    unknown: dict[str, float]

    def log_likelihoods(self, texts: DataFrame) -> DataFrame:
        """Return the mean per-word log-likelihood under each class for every ``key`` whose ``text`` contains words."""
        joined = _extract_bigrams(texts)
        for table, join_keys in (
            (self.pairs, ["previous", "word"]),
            (self.contexts, ["previous"]),
            (self.words, ["word"]),
        ):
            joined = joined.join(table, join_keys, "left")
        prob_template = (
            "ifnull(pair_{0}, 0) + ifnull(backoff_{0}, 1) * ifnull(word_{0}, {1!r}D)"
        )
        means = (
            F.avg(F.log(F.expr(prob_template.format(name, self.unknown[name])))).alias(
                name
            )
            for name in CLASSES
        )
        return joined.groupBy("key").agg(*means)


@dataclass(frozen=True)
class ToxicityModel:
    """Language models plus the logistic calibration that maps their log-likelihood ratio to a probability."""

    models: LanguageModels
    slope: float
    intercept: float

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and per-word ``log_ratio`` for each row.

        The score depends only on the text, which is never truncated. A null text or one without words scores 0 and has
        a null ratio. Duplicate rows and null ids get no special handling. Other columns are ignored regardless of name,
        and empty input returns no rows.
        """
        texts = docs.select(
            row_key(docs, id_col, text_col).alias("key"), F.col(text_col).alias("text")
        )
        log_ratios = self.models.log_likelihoods(texts).selectExpr(
            "key", "toxic - ordinary AS log_ratio"
        )
        score = F.coalesce(
            1 / (1 + F.exp(-self.intercept - self.slope * F.col("log_ratio"))),
            F.lit(0.0),
        )
        scored = texts.select("key").join(
            materialize(log_ratios, "ratios"), "key", "left"
        )
        predicted = (score >= 0.5).cast("int").alias("predicted")
        return scored.select(
            F.col("key.id").alias(id_col), score.alias("score"), predicted, "log_ratio"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: KneserNeyConfig = KneserNeyConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents that ``labels``, joined by id, marks as toxic (1) or ordinary (0).

    Other labels, null ids and null texts are ignored. Duplicates and near-duplicates count once. If only one class has
    examples, every text gets the same score; if neither does, no text is predicted toxic.
    """
    sampled_docs = _sample_training_data(
        docs, labels, config.max_class_bytes, id_col, text_col, label_col
    )
    sample = materialize(sampled_docs, "sample")
    class_counts = dict(sample.groupBy("key.toxic").count().collect())
    models = _fit_language_models(
        sample,
        (class_counts.get(1, 0) + 0.5) / (sum(class_counts.values()) + 1),
        config,
    )
    log_ratios = (
        models.log_likelihoods(sample)
        .selectExpr("toxic - ordinary", "key.toxic")
        .toArrow()
    )
    return ToxicityModel(
        models,
        *_fit_platt_scaling(*(column.to_numpy() for column in log_ratios.columns)),
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_bytes: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to ``max_bytes`` of distinct labelled text per class, as ``key`` (text hash and label) and ``text``.

    Texts are bucketed by hash into about a thousand bands of geometrically decreasing size, and each class selects the
    bands that fit its budget. Selection uses only ids and sizes, so only the selected texts are shuffled.
    """
    key = row_key(docs, id_col, text_col)
    text = docs[text_col].cast("string")
    parsed_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("toxic")
    )
    doc_sizes = docs.filter(text.isNotNull()).select(
        key.alias("row"), F.octet_length(text).alias("size")
    )
    labelled = doc_sizes.join(
        parsed_labels.filter("toxic IN (0, 1)").distinct(),
        F.col("row.id") == F.col("id"),
    )
    deduped = labelled.groupBy("row.text_hash", "toxic").agg(
        F.min("row").alias("row"), F.max("size").alias("size")
    )
    band = F.floor(
        _BANDS_PER_HALVING * F.log2(F.abs(F.col("text_hash").cast("double")) + 1)
    )
    banded = materialize(deduped.withColumn("band", band), "labelled")

    remaining_bytes = [max_bytes] * len(CLASSES)
    selected_bands = [[] for _ in CLASSES]
    band_sizes = banded.groupBy("band", "toxic").agg(
        F.sum(F.greatest("size", F.lit(_MIN_TEXT_BYTES)))
    )
    for band_id, label, size in sorted(band_sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_bands[label].append(band_id)
    in_sample = F.when(
        F.col("toxic") == 1, F.col("band").isin(selected_bands[1])
    ).otherwise(F.col("band").isin(selected_bands[0]))
    sampled_keys = materialize_lookup(
        banded.filter(in_sample).select(
            "row", F.struct("text_hash", "toxic").alias("key")
        ),
        "picks",
    )
    sampled_docs = docs.select(key.alias("row"), text.alias("text")).join(
        sampled_keys, "row"
    )
    return _drop_near_duplicates(sampled_docs.select("key", "text"))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate texts within each class by their minimum, then their maximum, six-word shingle hash.

    Otherwise, thousands of variants of one page would make each of its words look typical of its class.
    """
    starts = "sequence(1, greatest(size(words) - 5, 1))"
    shingled = sample.withColumn("words", _hash_words()).selectExpr(
        "key",
        "text",
        f"transform({starts}, start -> xxhash64(slice(words, start, 6))) AS shingles",
    )
    signatures = shingled.selectExpr(
        "key", "text", "array_min(shingles) AS least", "array_max(shingles) AS greatest"
    )
    for signature_col in ("least", "greatest"):
        signatures = top_k_per_group(
            signatures, ["key.toxic", signature_col], ["key"], 1
        )
    return signatures.select("key", "text")


def _fit_language_models(
    sample: DataFrame, toxic_prior: float, config: KneserNeyConfig
) -> LanguageModels:
    discount = f"{config.discount!r}D"
    is_significant = _g_statistic(toxic_prior) >= config.min_evidence
    per_text = (
        _extract_bigrams(sample.repartition("key"))
        .groupBy("key", "previous", "word")
        .count()
    )
    doc_freq_aggs = [
        F.count_if(F.col("key.toxic") == label).alias(f"docs_{name}")
        for label, name in enumerate(CLASSES)
    ]
    count_aggs = [
        F.expr(f"sum(if(key.toxic = {label}, count, 0)) AS {name}")
        for label, name in enumerate(CLASSES)
    ]
    bigram_counts = per_text.groupBy("previous", "word").agg(
        *count_aggs, *doc_freq_aggs
    )
    bigrams = materialize(
        bigram_counts.select(
            "previous", "word", *CLASSES, is_significant.alias("telling")
        ),
        "pairs",
    )

    discounted_count = f"if(telling, greatest({{0}} - {discount}, 0), 0)"
    continuation_count = "if(telling, least({0}, 1), {0})"
    sum_aggs = _per_class_exprs("sum({0}) AS total_{0}") + _per_class_exprs(
        f"sum({discounted_count}) AS kept_{{0}}"
    )
    per_context = (
        bigrams.groupBy("previous")
        .agg(*sum_aggs)
        .filter("kept_ordinary + kept_toxic > 0")
    )
    contexts = materialize(per_context, "contexts")
    significant_bigrams = bigrams.filter("telling").join(contexts, "previous")

    per_word = (
        _extract_bigrams(sample.repartition("key"))
        .select("key", "word")
        .distinct()
        .groupBy("word")
        .agg(*doc_freq_aggs)
    )
    continuations = bigrams.groupBy("word").agg(
        *_per_class_exprs(f"sum({continuation_count}) AS {{0}}")
    )
    flagged = continuations.join(
        per_word.select("word", is_significant.alias("telling")), "word"
    )
    unigrams = materialize(
        flagged.withColumn("shared", sum(_per_class_exprs(continuation_count))), "words"
    )
    totals = (
        unigrams.agg(
            F.count("*").alias("types"), F.sum("shared").alias("shared"), *sum_aggs
        )
        .fillna(0)
        .first()
    )

    # Spread the shared level's discounted mass uniformly over the vocabulary plus one out-of-vocabulary token.
    floor_prob = (
        config.discount * totals.types / totals.shared / (totals.types + 1)
        if totals.types
        else 1.0
    )
    shared_prob = (F.col("shared") - config.discount) / max(
        totals.shared, 1
    ) + floor_prob
    unigram_probs, oov_probs = [], {}
    for name, class_count in zip(CLASSES, _per_class_exprs(discounted_count)):
        total = max(totals[f"total_{name}"], 1)
        backoff = 1 - totals[f"kept_{name}"] / total
        unigram_probs.append(
            (class_count / total + backoff * shared_prob).alias(f"word_{name}")
        )
        oov_probs[name] = backoff * floor_prob

    bigram_probs = _per_class_exprs(
        f"{discounted_count} / greatest(total_{{0}}, 1) AS pair_{{0}}"
    )
    backoffs = _per_class_exprs("1 - kept_{0} / greatest(total_{0}, 1) AS backoff_{0}")
    return LanguageModels(
        materialize_lookup(
            significant_bigrams.select("previous", "word", *bigram_probs), "pair-model"
        ),
        materialize_lookup(contexts.select("previous", *backoffs), "context-model"),
        materialize_lookup(unigrams.select("word", *unigram_probs), "word-model"),
        oov_probs,
    )


def _extract_bigrams(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per hashed ``word``, with the ``previous`` word's hash (0 for the first word)."""
    hashed = texts.select("key", _hash_words().alias("words"))
    # With plain posexplode, the optimizer would infer a filter that tokenizes each text a second time.
    exploded = hashed.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    ).filter("place IS NOT NULL")
    return exploded.selectExpr(
        "key", "ifnull(get(words, place - 1), 0L) AS previous", "word"
    )


def _hash_words() -> Column:
    return F.transform(tokenize_lowercase("text"), lambda word: F.xxhash64(word))


def _per_class_exprs(template: str) -> list[Column]:
    return [F.expr(template.format(name)) for name in CLASSES]


def _g_statistic(toxic_prior: float) -> Column:
    """Compute the G-statistic of an n-gram's per-class document frequencies against the class priors."""
    doc_freq = F.col("docs_ordinary") + F.col("docs_toxic")
    terms = []
    for name, prior in zip(CLASSES, (1 - toxic_prior, toxic_prior)):
        observed = F.col(f"docs_{name}")
        terms.append(
            F.when(
                observed > 0, observed * F.log(observed / (prior * doc_freq))
            ).otherwise(0.0)
        )
    return F.greatest(2 * sum(terms), F.lit(0.0))


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite when the classes are separable."""
    n_toxic = int(labels.sum())
    n_ordinary = int((1 - labels).sum())
    prior_log_odds = math.log((n_toxic + 0.5) / (n_ordinary + 1))
    if not n_toxic or not n_ordinary or np.ptp(log_ratios) < 1e-9:
        return 0.0, prior_log_odds
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.array([0.0, prior_log_odds])
    for _ in range(100):
        scores = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * (scores * (1 - scores))) @ features + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
