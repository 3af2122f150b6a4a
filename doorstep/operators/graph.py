"""Graph algorithms on tables of edges. Every pass is stored, so a lost executor costs one pass at most."""

import math
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.frames import prefix_columns
from doorstep.operators.joins import join_lookup
from doorstep.sources.workspace import checkpoint, materialize

EDGES_PER_PARTITION = 20_000

_FEW_LINKS = 250_000
_EDGES_PER_TASK = 2_000_000
_STEPS_PER_PASS = 8
_TELEPORT_NODE = "-1L"
# The share of jumps that wait a step. Without it, scores would swing between dead ends and the jump node for ever.
_TELEPORT_DELAY = 0.4


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """For each linked ``node``, the smallest node of its ``component``, and the component's ``size``.

    Each pass merges every node into the neighbor, or itself, that comes first in a fresh random order. That shrinks
    any graph by a constant factor on average, long chains included, so the number of passes is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    links = _deduplicate_edges(edges, left, right)
    merges = []
    for seed in count():
        ends = links.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
        ranked = ", ".join(
            f"struct(xxhash64({end}, {seed}), {end} AS id)" for end in ends.columns
        )
        merge = checkpoint(
            ends.groupBy("node").agg(F.expr(f"min(least({ranked})).id AS root"))
        )
        merges.append(merge)
        merged = links.join(merge.toDF("a", "root_a"), "a").join(
            merge.toDF("b", "root_b"), "b"
        )
        links = _deduplicate_edges(merged, "root_a", "root_b")
        if links.isEmpty():
            break

    # A component that finished early holds no node of a later pass, so following the passes backward is enough.
    roots = merges.pop()
    for merge in reversed(merges):
        followed = merge.join(roots.toDF("root", "final_root"), "root", "left")
        roots = followed.select("node", F.coalesce("final_root", "root").alias("root"))
    if merges:
        roots = checkpoint(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(roots, components, "root").select("node", "component", "size")


def _deduplicate_edges(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The distinct undirected links ``a < b``, stored."""
    between_two = edges.filter(F.col(left) != F.col(right))
    links = between_two.select(
        F.least(left, right).alias("a"), F.greatest(left, right).alias("b")
    )
    return materialize(links.distinct(), "links")


class WeightedGraph(NamedTuple):
    """A graph laid out for sending values along its links many times.

    ``nodes`` has each node's ``id``, a compact integer ``node``, its ``out_weight`` and its number of ``parts``.
    ``links`` has ``node``, ``part``, ``target``, ``target_parts``, ``weight`` and ``share``, the weight as a share of
    the source's. The links of a hub are cut into parts, so that no task has to serve all of them.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def build(
        cls, edges: DataFrame, links_per_part: int = EDGES_PER_PARTITION
    ) -> "WeightedGraph":
        """Lay out distinct edges ``from_id``, ``to_id``, ``weight``."""
        edges = materialize(edges, "edges")
        ends = edges.selectExpr(
            "stack(2, from_id, weight, to_id, NULL) AS (id, weight)"
        )
        parts = F.expr(f"int(count(weight) DIV {links_per_part}) + 1 AS parts")
        per_node = ends.groupBy("id").agg(F.sum("weight").alias("out_weight"), parts)
        nodes = materialize(
            per_node.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        linked = edges.join(prefix_columns(nodes, "from_"), "from_id").join(
            prefix_columns(nodes, "to_"), "to_id"
        )
        links = linked.selectExpr(
            "from_node AS node",
            "pmod(hash(to_node), from_parts) AS part",
            "to_node AS target",
            "to_parts AS target_parts",
            "weight",
            "weight / from_out_weight AS share",
        )
        return cls(nodes, links)


def make_message_aggregator(
    links: DataFrame,
) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Store ``links`` and return a function that moves values along them.

    It takes a row of values per ``node`` and aggregates what arrives at each node by the SQL in ``totals``.
    """
    links = materialize(links, "links")
    # Few links are left to be broadcast. Many are streamed past a hash table of the values, which spreads them over
    # all cores and spares sorting them at every step.
    size = links.count()
    many = size > _FEW_LINKS
    # A task sends each target one total, so the fewer the tasks, the less is shuffled. Its links bound its memory.
    tasks = max(
        links.sparkSession.sparkContext.defaultParallelism, size // _EDGES_PER_TASK + 1
    )

    def send(values: DataFrame, totals: Sequence[str]) -> DataFrame:
        copies = values.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        sent = (copies.hint("shuffle_hash") if many else copies).join(
            links, ["node", "part"]
        )
        received = (
            (sent.coalesce(tasks) if many else sent)
            .groupBy("target", "target_parts")
            .agg(*map(F.expr, totals))
        )
        return received.withColumnsRenamed({"target": "node", "target_parts": "parts"})

    return send


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """The stationary PageRank ``score`` of each ``id`` in a table of ``from_id``, ``to_id`` and ``weight``.

    Random jumps pass through one extra node that links to all others. That keeps the whole iteration a chain of
    joins, with no total to fetch between steps. It ends when one step changes no score by more than ``tolerance``
    times that score.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    nodes, links = WeightedGraph.build(edges, links_per_part)
    size = nodes.count()
    if size == 0:
        return nodes.selectExpr("id", "0D AS score")

    jump_parts = size // links_per_part + 1
    send = make_message_aggregator(
        _with_teleport_edges(nodes, links, damping, size, jump_parts)
    )
    in_the_air = f"{(1 - damping) / (1 - _TELEPORT_DELAY)!r}D"
    scores = nodes.selectExpr("node", "parts", f"{1 / size!r}D AS score").union(
        nodes.sparkSession.range(1).selectExpr(
            _TELEPORT_NODE, str(jump_parts), in_the_air
        )
    )
    # Every step shrinks the error by at least this factor, so twice as many steps as that takes mean bad weights.
    enough_steps = math.log(tolerance * (1 - damping) / size) / math.log(
        max(damping, 1 - _TELEPORT_DELAY)
    )
    for _ in range(math.ceil(2 * enough_steps / _STEPS_PER_PASS)):
        for _ in range(_STEPS_PER_PASS):
            scores = send(
                scores,
                [
                    "sum(score * share) AS score",
                    "sum(if(share = 0, score, 0)) AS previous",
                ],
            )
        scores = checkpoint(scores)
        real_nodes = scores.filter(f"node != {_TELEPORT_NODE}")
        change, total = real_nodes.selectExpr(
            "max(abs(previous / score - 1))", "sum(score)"
        ).first()
        if change <= tolerance:
            return nodes.join(scores, "node").select(
                "id", (F.col("score") / total).alias("score")
            )
    raise RuntimeError(
        f"PageRank did not settle: the last step still changed a score by {change:.1e} of itself."
    )


def _with_teleport_edges(
    nodes: DataFrame, links: DataFrame, damping: float, size: int, jump_parts: int
) -> DataFrame:
    """The damped links, those to and from the jump node, and an idle one per node to carry its previous score."""
    followed = links.select(
        "node",
        "part",
        "target",
        "target_parts",
        (F.col("share") * damping).alias("share"),
    )
    take_off = f"node, 0, {_TELEPORT_NODE}, {jump_parts}, if(out_weight IS NULL, 1D, {1 - damping!r}D)"
    land = f"{_TELEPORT_NODE}, pmod(hash(node), {jump_parts}), node, parts, {(1 - _TELEPORT_DELAY) / size!r}D"
    idle = "node, 0, node, parts, 0D"
    wait = nodes.sparkSession.range(1).selectExpr(
        _TELEPORT_NODE, "0", _TELEPORT_NODE, str(jump_parts), f"{_TELEPORT_DELAY!r}D"
    )
    return followed.union(
        nodes.selectExpr(f"stack(3, {take_off}, {land}, {idle})")
    ).union(wait)
