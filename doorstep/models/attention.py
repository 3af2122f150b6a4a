"""A recommender that learns which of a session's steps to attend to.

Each step generates candidate listings through several *heads*: forward transitions, backward transitions, revisits of
the same listing, listings in the same neighborhood, and global popularity. A small network assigns each step a weight
per head, based on its age and the feature differences between its listing and the current one. A single softmax over
all steps and heads mixes their pointers into a distribution over the next listing, as in pointer networks for
repeat-aware recommendation (Ren et al., "RepeatNet", 2019).

The network is fitted by maximum likelihood. Each task runs Adam on its own partition, and Spark averages the resulting
weights after each epoch. An example pairs a transition with every preceding step, so the examples are far larger than
the input steps. They are never materialized: each task receives whole session chunks and expands them in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.columns import LISTING_ID_COL, SESSION_ID_COL
from doorstep.frames import cached, top_k_per_group
from doorstep.models.neighbors import (
    LINKS_PER_LISTING,
    map_ids_to_items,
    build_item_lookup,
)
from doorstep.models.next_listing import (
    build_recommendation_lists,
    compute_listing_popularity,
)
from doorstep.operators.joins import hash_id_columns, join_lookup
from doorstep.operators.ordering import count_preceding
from doorstep.session import run_concurrently
from doorstep.sources.tables import read_table, store_table, write_table
from doorstep.sources.workspace import materialize, scratch_scope

# Per head: a step's lookup key, then the source and candidate of the link that a training step counts toward.
_HEADS = {
    "onward": ("item", "item", "next_item"),
    "backward": ("item", "next_item", "item"),
    "again": ("item", "item", "item"),
    "nearby": ("place", "place", "item"),
    "popular": ("0L", "0L", "item"),
}
_SOURCE_ARRAY_EXPR = f"array({', '.join(source for source, _, _ in _HEADS.values())})"
_ITEM_SOURCE_HEADS = [
    head for head, (source, _, _) in enumerate(_HEADS.values()) if source == "item"
]
_LINK_FIELDS = ("head", "source", "chance")

# Listing feature vector. Numeric features are scaled so that 1 is a large difference; categorical features are hashed
# to integers, so two values differ by either 0 or at least 1.
_LISTING_FEATURE_EXPRS = (
    "ln(price)",
    "ln(usable_areas)",
    "bedrooms / 3",
    "hash(unit_type)",
    "hash(state, city)",
    "hash(state, city, neighborhood)",
)
# Network inputs for each step. Feature differences are capped at 1, and a missing value counts as a difference of 1.
_INPUT_EXPRS = (
    "1D",
    "ln(age)",
    "double(age = 1)",
    "double(age = 2)",
    f"double({LISTING_ID_COL} = current.id)",
    *(
        f"least(abs(vector[{axis}] - current.vector[{axis}]), 1D)"
        for axis in range(len(_LISTING_FEATURE_EXPRS))
    ),
)
_INPUT_ARRAY_EXPR = f"array({', '.join(_INPUT_EXPRS)})"

_EXAMPLES_PER_TASK = 20_000
_EXAMPLES_PER_BATCH = 10_000
_EXAMPLES_PER_UPDATE = 256
_MIN_UPDATES = 40
# Keeps the likelihood above zero when no head points to the target listing.
_LIKELIHOOD_EPSILON = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Every transition in every session is a training example.

    Sessions are split into ``folds``, and each example uses only out-of-fold links, so the network learns how well
    links generalize to held-out sessions. For training, each session is split into chunks of ``window`` steps, and a
    transition attends to the preceding steps in its chunk; scoring attends to all steps.
    ``links_per_source`` limits the size of the link table, and ``None`` keeps every link. With zero ``epochs`` the
    attention stays uniform.
    """

    folds: int = 5
    window: int = 24
    links_per_source: int | None = LINKS_PER_LISTING
    hidden_units: int = 8
    epochs: int = 5
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class AttentionRecommender:
    """A trained model: listing ``vectors``, popularity (``reach``), per-head ``links`` and network ``weights``."""

    vectors: DataFrame
    reach: DataFrame
    links: DataFrame
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        steps: DataFrame,
        catalog: DataFrame,
        model_dir: str,
        config: TrainingConfig = TrainingConfig(),
    ) -> "AttentionRecommender":
        """Train on session steps and save the model to ``model_dir``."""
        spark = steps.sparkSession
        vector_expr = f"array({', '.join(f'double({expr})' for expr in _LISTING_FEATURE_EXPRS)}) AS vector"
        location_expr = "concat(state, '/', city, '/', neighborhood)"
        listing_features = catalog.selectExpr(
            LISTING_ID_COL,
            vector_expr,
            f"nvl2({location_expr}, xxhash64({location_expr}), NULL) AS place",
        )
        with scratch_scope(spark):
            vectors, popularity = run_concurrently(
                spark,
                lambda: store_table(listing_features, f"{model_dir}/vectors"),
                lambda: store_table(
                    compute_listing_popularity(steps), f"{model_dir}/reach"
                ),
            )
            item_lookup = build_item_lookup(popularity)
            item_features = materialize(
                map_ids_to_items(
                    vectors.withColumnRenamed(LISTING_ID_COL, "item"),
                    item_lookup,
                    "item",
                ),
                "vectors",
            )
            sequences = _encode_sequences(steps, item_lookup, config)
            links = _build_out_of_fold_links(sequences, item_features, config)
            all_fold_links = links.selectExpr(
                "head", "source", "candidate", f"affinities[{config.folds}] AS affinity"
            )
            transitions = sequences.filter("next_item IS NOT NULL")
            weights, _ = run_concurrently(
                spark,
                lambda: _fit_weights(
                    _build_training_rows(transitions, item_features, links),
                    transitions.count(),
                    config,
                ),
                lambda: write_table(
                    all_fold_links.filter("affinity > 0"), f"{model_dir}/links"
                ),
            )
            write_table(
                spark.range(1).select(F.lit(weights.tolist()).alias("weights")),
                f"{model_dir}/network",
            )
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "AttentionRecommender":
        """Load a model saved by :meth:`train`."""
        tables = (
            read_table(spark, f"{model_dir}/{name}")
            for name in ("vectors", "reach", "links")
        )
        return cls(
            *tables, np.array(read_table(spark, f"{model_dir}/network").first().weights)
        )

    def recommend(self, history: DataFrame, k: int = 10) -> DataFrame:
        """Return ``last_seen_id`` and ``k`` distinct ``recommended_ids`` per session, given steps with an ``age``."""
        weights = self.weights

        @F.arrow_udf("array<double>")
        def step_logits(inputs: pa.Array) -> pa.Array:
            logits, _ = _forward(
                weights, inputs.flatten().to_numpy().reshape(-1, len(_INPUT_EXPRS))
            )
            return pa.ListArray.from_arrays(
                np.arange(len(inputs) + 1, dtype=np.int32) * len(_HEADS), logits.ravel()
            )

        with_features = hash_id_columns(history, SESSION_ID_COL, LISTING_ID_COL).join(
            hash_id_columns(self.vectors, LISTING_ID_COL), LISTING_ID_COL, "left"
        )
        steps = materialize(
            with_features.join(build_item_lookup(self.reach), LISTING_ID_COL, "left"),
            "steps",
        )
        current_listings = steps.filter("age = 1").selectExpr(
            SESSION_ID_COL, f"struct({LISTING_ID_COL} AS id, vector) AS current"
        )
        with_logits = join_lookup(steps, current_listings, SESSION_ID_COL).withColumn(
            "logits", step_logits(F.expr(_INPUT_ARRAY_EXPR))
        )
        attention_logits = materialize(
            with_logits.select(SESSION_ID_COL, "item", "place", "logits"), "attention"
        )
        # Skip softmax normalization, since a constant factor per session does not affect the ranking.
        max_logits = attention_logits.groupBy(SESSION_ID_COL).agg(
            F.max(F.array_max("logits")).alias("peak")
        )
        pointers = join_lookup(attention_logits, max_logits, SESSION_ID_COL).selectExpr(
            "*", f"posexplode({_SOURCE_ARRAY_EXPR}) AS (head, source)"
        )
        source_weights = pointers.groupBy(SESSION_ID_COL, "head", "source").agg(
            F.expr("sum(exp(logits[head] - peak)) AS weight")
        )
        return build_recommendation_lists(
            source_weights, self.links, ["head", "source"], history, self.reach, k
        )


def _encode_sequences(
    steps: DataFrame, item_lookup: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Encode steps as integers: ``fold``, ``stretch`` (chunk id), ``slot`` (position in chunk), ``item``, ``next_item``."""
    chunked_steps = count_preceding(
        steps, [SESSION_ID_COL], ["event_ts", LISTING_ID_COL], "number"
    ).selectExpr(
        f"int(pmod(xxhash64({SESSION_ID_COL}, {config.seed}), {config.folds})) AS fold",
        f"xxhash64({SESSION_ID_COL}, number DIV {config.window}) AS stretch",
        f"int(number % {config.window}) AS slot",
        f"xxhash64({SESSION_ID_COL}, number) AS example",
        f"{LISTING_ID_COL} AS item",
        "next_id",
    )
    encoded_steps = map_ids_to_items(
        hash_id_columns(chunked_steps, "next_id"), item_lookup, "item"
    )
    transitions = encoded_steps.join(
        item_lookup.toDF("next_id", "next_item"), "next_id"
    )
    last_steps = encoded_steps.filter("next_id IS NULL")
    return materialize(
        transitions.unionByName(last_steps, allowMissingColumns=True).drop("next_id"),
        "stretches",
    )


def _build_out_of_fold_links(
    steps: DataFrame, item_features: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return one row per link with its ``affinities``: one per held-out fold, followed by one over all folds.

    An affinity is the link's share of its source's total count, or 0 if it is not among that source's top links.
    """
    source_keys = ["head", "source"]
    folds = range(config.folds + 1)
    max_links = config.links_per_source
    stack_args = ", ".join(
        f"{head}, {source}, {candidate}"
        for head, (_, source, candidate) in enumerate(_HEADS.values())
    )
    with_location = steps.join(item_features.select("item", "place"), "item", "left")
    observed_links = with_location.selectExpr(
        "fold", f"stack({len(_HEADS)}, {stack_args}) AS (head, source, candidate)"
    ).dropna()
    counts = F.array(*(F.count_if(F.col("fold") != fold) for fold in folds))
    weights = materialize(
        observed_links.groupBy(*source_keys, "candidate").agg(counts.alias("weights")),
        "weights",
    )
    sums = F.array(*(F.sum(F.col("weights")[fold]) for fold in folds))
    totals = materialize(
        weights.groupBy(*source_keys).agg(
            sums.alias("totals"), F.count("*").alias("n_links")
        ),
        "totals",
    )

    keep_condition = "weights[{0}] > 0"
    if max_links is not None:
        high_degree_links = join_lookup(
            weights,
            totals.filter(F.col("n_links") > max_links).select(source_keys),
            source_keys,
        )
        per_fold = high_degree_links.selectExpr(
            *source_keys, "candidate", "posexplode(weights) AS (fold, weight)"
        )
        ranked = top_k_per_group(
            per_fold,
            [*source_keys, "fold"],
            [F.desc("weight"), "candidate"],
            max_links + 1,
        )
        first_excluded = F.sort_array(
            F.collect_list(F.struct("fold", "weight", "candidate"))
        ).alias("first_out")
        totals = totals.join(
            ranked.filter(F.col("rank") > max_links)
            .groupBy(*source_keys)
            .agg(first_excluded),
            source_keys,
            "left",
        )
        keep_condition += """ AND (first_out IS NULL OR weights[{0}] > first_out[{0}].weight
                         OR weights[{0}] = first_out[{0}].weight AND candidate < first_out[{0}].candidate)"""
    affinity_exprs = ", ".join(
        f"if({keep_condition.format(fold)}, weights[{fold}] / totals[{fold}], 0D)"
        for fold in folds
    )
    links = join_lookup(weights, totals, source_keys).selectExpr(
        *source_keys, "candidate", f"array({affinity_exprs}) AS affinities"
    )
    return materialize(links, "links")


def _build_training_rows(
    transitions: DataFrame, item_features: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the input to :func:`_iter_example_batches`: a row per transition and a row per link to its target listing.

    Link rows carry a nonzero probability in ``chance``. Any number of listings may link to a candidate, so only those
    already seen in the chunk are looked up. Heads that are not keyed by listing have at most one link per candidate.
    """
    targets = transitions.selectExpr(
        "stretch", "slot", "fold", "next_item AS candidate"
    )
    seen_expr = "collect_set(item) OVER (PARTITION BY stretch ORDER BY slot ROWS UNBOUNDED PRECEDING) AS seen"
    source_target_pairs = transitions.selectExpr(
        "*", "next_item AS candidate", seen_expr
    ).selectExpr(*targets.columns, "explode(seen) AS source")
    has_item_source = F.col("head").isin(_ITEM_SOURCE_HEADS)
    matched_links = source_target_pairs.join(
        links.filter(has_item_source), ["source", "candidate"]
    )
    matched_links = matched_links.unionByName(
        targets.join(links.filter(~has_item_source), "candidate")
    )
    target_probs = matched_links.selectExpr(
        "stretch", "slot", "head", "source", "affinities[fold] AS chance"
    ).filter("chance > 0")
    feature_exprs = (
        f"vector[{axis}] AS axis_{axis}" for axis in range(len(_LISTING_FEATURE_EXPRS))
    )
    with_features = transitions.join(item_features, "item", "left")
    steps = with_features.selectExpr(
        "stretch",
        "slot",
        "example",
        "item",
        f"{_SOURCE_ARRAY_EXPR} AS sources",
        *feature_exprs,
    )
    return steps.unionByName(target_probs, allowMissingColumns=True)


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with a row per transition, holding each preceding step's inputs and per-head target probabilities.

    Expects one partition of :func:`_build_training_rows`, sorted by chunk and position, with each transition before
    its links.
    """
    if not (input_batches := list(batches)):
        return
    training_rows = pa.Table.from_batches(input_batches)
    is_transition = training_rows["head"].is_null().to_numpy()
    transitions = training_rows.filter(is_transition)
    links = training_rows.filter(~is_transition)
    lengths = transitions["slot"].to_numpy() + 1
    items = transitions["item"].to_numpy()
    vectors = np.column_stack(
        [
            transitions[f"axis_{axis}"].to_numpy()
            for axis in range(len(_LISTING_FEATURE_EXPRS))
        ]
    )
    sources = (
        transitions["sources"]
        .combine_chunks()
        .flatten()
        .fill_null(0)
        .to_numpy()
        .reshape(-1, len(_HEADS))
    )

    def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group_idx = np.repeat(np.arange(len(sizes)), sizes)
        return (
            group_idx,
            np.arange(len(group_idx)) - (np.cumsum(sizes) - sizes)[group_idx],
        )

    transition_idx, lag = expand_group_indices(lengths)
    differences = np.fmin(
        np.abs(vectors[transition_idx - lag] - vectors[transition_idx]), 1
    )
    inputs = (
        np.ones(len(transition_idx)),
        np.log(lag + 1),
        lag == 0,
        lag == 1,
        items[transition_idx - lag] == items[transition_idx],
        differences,
    )
    rows = np.column_stack([*inputs, np.zeros((len(transition_idx), len(_HEADS)))])

    offsets = np.concatenate([[0], np.cumsum(lengths)])
    link_to_transition = np.cumsum(is_transition)[~is_transition] - 1
    link_idx, lag = expand_group_indices(lengths[link_to_transition])
    transition_idx, head, source, target_probs = link_to_transition[link_idx], *(
        links[name].to_numpy()[link_idx] for name in _LINK_FIELDS
    )
    matches_source = sources[transition_idx - lag, head] == source
    rows[
        (offsets[transition_idx] + lag)[matches_source],
        len(_INPUT_EXPRS) + head[matches_source],
    ] = target_probs[matches_source]

    steps = pa.LargeListArray.from_arrays(
        offsets, pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1])
    )
    shuffled_idx = np.argsort(transitions["example"].to_numpy(), kind="stable")
    for batch_start in range(0, len(shuffled_idx), _EXAMPLES_PER_BATCH):
        yield pa.record_batch(
            {
                "steps": steps.take(
                    shuffled_idx[batch_start : batch_start + _EXAMPLES_PER_BATCH]
                )
            }
        )


def _fit_weights(
    training_rows: DataFrame, n_examples: int, config: TrainingConfig
) -> np.ndarray:
    """Fit the network weights to ``n_examples`` transitions. The output layer starts at zero (uniform attention)."""
    first_layer = np.random.default_rng(config.seed).normal(
        0, 0.5, len(_INPUT_EXPRS) * config.hidden_units
    )
    weights = np.concatenate(
        [first_layer, np.zeros((len(_INPUT_EXPRS) + config.hidden_units) * len(_HEADS))]
    )
    partitioned = training_rows.repartition(
        n_examples // _EXAMPLES_PER_TASK + 1, "stretch"
    )
    shards = partitioned.sortWithinPartitions("stretch", "slot", "head").drop("stretch")
    with cached(shards):
        for _ in range(config.epochs if n_examples else 0):
            partition_weights = shards.mapInArrow(
                partial(_train_partition, weights, config),
                "size long, weights array<double>",
            )
            exploded_weights = partition_weights.select(
                "size", F.posexplode("weights").alias("position", "weight")
            )
            averages = exploded_weights.groupBy("position").agg(
                F.expr("sum(size * weight) / sum(size)")
            )
            weights = np.array([weight for _, weight in sorted(averages.collect())])
    return weights


def _train_partition(
    start: np.ndarray, config: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run Adam on one partition and yield its example count and weights. Small partitions get multiple passes."""
    weights = start.copy()
    first_moment = 0.0
    second_moment = 0.0
    n_updates = 0
    n_examples = 0
    for batch in _iter_example_batches(batches):
        n_examples += len(batch)
        offsets = range(0, len(batch), _EXAMPLES_PER_UPDATE)
        for offset in islice(
            cycle(offsets), max(len(offsets), _MIN_UPDATES - n_updates)
        ):
            gradient = _compute_gradient(
                weights, batch["steps"][offset : offset + _EXAMPLES_PER_UPDATE]
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            n_updates = n_updates + 1
            scale = np.sqrt(second_moment / (1 - 0.99**n_updates)) + 1e-8
            weights -= (
                config.learning_rate * first_moment / (1 - 0.9**n_updates) / scale
            )
    yield pa.record_batch({"size": [n_examples], "weights": [weights]})


def _compute_gradient(weights: np.ndarray, examples: pa.Array) -> np.ndarray:
    """Compute the gradient of the mean negative log-likelihood over ``examples``."""
    rows = (
        examples.flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_INPUT_EXPRS) + len(_HEADS))
    )
    inputs, target_probs = np.hsplit(rows, [len(_INPUT_EXPRS)])
    example_idx = np.repeat(
        np.arange(len(examples)), examples.value_lengths().to_numpy()
    )

    def sum_per_example(values: np.ndarray) -> np.ndarray:
        return np.bincount(example_idx, values.sum(axis=1))[example_idx, None]

    logits, hidden = _forward(weights, inputs)
    attention = np.exp(logits - logits.max())
    attention /= sum_per_example(attention)
    joint_probs = attention * (target_probs + _LIKELIHOOD_EPSILON)
    grad_logits = (attention - joint_probs / sum_per_example(joint_probs)) / len(
        examples
    )
    grad_hidden = (
        grad_logits
        @ _unpack_layers(weights)[1][len(_INPUT_EXPRS) :].T
        * (1 - hidden**2)
    )
    return np.concatenate(
        [
            (inputs.T @ grad_hidden).ravel(),
            (np.hstack([inputs, hidden]).T @ grad_logits).ravel(),
        ]
    )


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's per-head logits and hidden activations. A skip connection feeds inputs to the output layer."""
    first_layer, output_layer = _unpack_layers(weights)
    hidden = np.tanh(inputs @ first_layer)
    return np.hstack([inputs, hidden]) @ output_layer, hidden


def _unpack_layers(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_units = (len(weights) - len(_INPUT_EXPRS) * len(_HEADS)) // (
        len(_INPUT_EXPRS) + len(_HEADS)
    )
    first_layer, output_layer = np.split(weights, [len(_INPUT_EXPRS) * hidden_units])
    return first_layer.reshape(len(_INPUT_EXPRS), hidden_units), output_layer.reshape(
        -1, len(_HEADS)
    )
