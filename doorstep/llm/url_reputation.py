"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

A host's reputation is the posterior of its bad-page rate in a hierarchical beta-binomial model: host rates vary around
their registered domain's rate, domain rates around their suffix's, and suffix rates around the global rate. The
dispersion at each level is estimated from the labelled pages (empirical Bayes). The estimate for a host with few labels
therefore shrinks toward related hosts, while a host with many labels is scored mostly on its own data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName
from doorstep.llm.documents import text_or_empty
from doorstep.operators.joins import join_lookup
from doorstep.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Every top-level domain is implicitly a suffix.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.br",
    "gov.uk",
    "net.br",
    "org.au",
    "org.br",
    "org.uk",
)

_HIERARCHY_LEVELS = ("web", "suffix", "domain", "host")
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class ReputationConfig:
    """Parameters for blocking hosts whose bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``.

    Each level's prior strength, in pages, is estimated and clamped to ``strength_range``. Levels with insufficient data
    use ``default_strength``. ``suffixes`` may be the full public suffix list.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    default_strength: float = 10.0
    strength_range: tuple[float, float] = (1.0, 1000.0)
    suffixes: Sequence[str] = COMPOUND_SUFFIXES


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    host = F.regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to ``?``, ``#`` or the end; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 2)


def label_urls_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Return the ``url`` of each page that matches a rule, labelled ``bad`` if the rule blocks it."""
    matched = _with_matching_rule(
        pages.select(F.col(url_col).alias("url")), rules
    ).filter("rule IS NOT NULL")
    return matched.select("url", (F.col("rule.verdict") == BLOCK).alias("bad"))


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation for each page.

    ``labelled_pages`` contains a ``url`` and a ``bad`` label per page. Every row counts unless its host or label is
    missing. The longest matching rule takes precedence; ties go to the longer host, then to a block rule. A URL that is
    null or has no host is allowed and has a null reputation. A lower bound equal to the threshold does not block, and
    without labelled pages only rules block. Duplicate rows and null ids get no special handling. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """
    with_rule = _with_matching_rule(
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), rules
    )
    scored = join_lookup(
        with_rule,
        compute_host_reputation(with_rule.select("host"), labelled_pages, config),
        "host",
        "left",
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > config.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("rule.verdict", reputation_verdict).alias("verdict")
    rule_name = F.col("rule.name").alias("rule")
    reputation_cols = ("bad_rate", "bad_rate_bound")
    return scored.select(
        F.col("id").alias(id_col), "host", "path", rule_name, verdict, *reputation_cols
    )


def compute_host_reputation(
    hosts: DataFrame,
    labelled_pages: DataFrame,
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Compute the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound`` for each ``host`` in either table.

    Counts are first aggregated bottom-up. Each child's effective sample size is limited by its level's prior strength,
    so one very large host cannot dominate its siblings. Priors are then propagated top-down, each excluding the child's
    own counts (leave-one-out).
    """
    host_labels = labelled_pages.select(
        url_host("url").alias("host"),
        F.col("bad").cast("boolean").cast("double").alias("bad"),
    )
    all_hosts = host_labels.unionByName(
        hosts.select("host"), allowMissingColumns=True
    ).filter("host != ''")
    per_host = all_hosts.groupBy("host").agg(
        F.expr("double(count(bad)) AS pages"), F.expr("ifnull(sum(bad), 0) AS bad")
    )
    nodes = materialize(_with_domain_hierarchy(per_host, config.suffixes), "hosts")
    levels = []
    for depth in reversed(range(1, len(_HIERARCHY_LEVELS))):
        parent_keys = list(_HIERARCHY_LEVELS[:depth])
        strength = _estimate_prior_strength(nodes, parent_keys, config)
        children = nodes.withColumn(
            "weight", (strength + 1) / (strength + F.col("pages"))
        )
        levels.append((children, parent_keys, strength))
        weighted_sums = F.expr("sum(weight * pages) AS pages"), F.expr(
            "sum(weight * bad) AS bad"
        )
        nodes = materialize(
            children.groupBy(parent_keys).agg(*weighted_sums), "parents"
        )

    posteriors = nodes.selectExpr("web", "1 + bad AS alpha", "2 + pages AS total")
    for children, parent_keys, strength in reversed(levels):
        total_excl_child = F.expr("total - weight * pages")
        bad_excl_child = F.expr("alpha - weight * bad")
        # The prior's variance combines the uncertainty in the parent's rate with the dispersion around that rate.
        effective_strength = (
            strength * total_excl_child / (strength + total_excl_child + 1)
        )
        posteriors = join_lookup(children, posteriors, parent_keys).select(
            *_HIERARCHY_LEVELS[: len(parent_keys) + 1],
            (
                effective_strength * bad_excl_child / total_excl_child + F.col("bad")
            ).alias("alpha"),
            (effective_strength + F.col("pages")).alias("total"),
        )
    rate = F.col("alpha") / F.col("total")
    lower_bound = _wilson_lower_bound(rate, F.col("total") + 1, config.confidence)
    return posteriors.select(
        "host", rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {invalid_verdicts.pop()}")
    match_exprs = []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    parsed = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumn(
        "rule",
        F.coalesce(
            *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
        ),
    )


def _with_domain_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add each host's registered domain and suffix, ignoring userinfo and port. An IP address is its own domain."""
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    is_ip_address = hostname.rlike(r"^(\[|[0-9.]+\z)")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_suffix_labels = F.when(
            F.substring_index(hostname, ".", -n_labels).isin(*suffixes), n_labels
        ).otherwise(n_suffix_labels)
    parsed = hosts.withColumns(
        {"name": hostname, "is_address": is_ip_address, "labels": n_suffix_labels}
    )
    return parsed.selectExpr(
        *hosts.columns,
        "'' AS web",
        "if(is_address, '', substring_index(name, '.', -labels)) AS suffix",
        "if(is_address, name, substring_index(name, '.', -labels - 1)) AS domain",
    )


def _estimate_prior_strength(
    children: DataFrame, parent_keys: Sequence[str], config: ReputationConfig
) -> float:
    """Estimate prior strength from the overdispersion among siblings, using the method of moments (Kleinman, 1973).

    A child's weight saturates as its page count passes the default strength, so a very large host cannot dominate.
    """
    weight_expr = f"pages / (pages + {config.default_strength!r}D) AS say"
    parent_stats = (
        children.filter("pages > 0")
        .selectExpr("*", "bad / pages AS rate", weight_expr)
        .groupBy(*parent_keys)
        .agg(
            F.expr(
                "sum(say * rate) / sum(say) * (1 - sum(say * rate) / sum(say)) AS variance"
            ),
            F.expr(
                "sum(say * rate * rate) - pow(sum(say * rate), 2) / sum(say) AS scatter"
            ),
            F.expr("sum(say / pages) - sum(say * say / pages) / sum(say) AS chance"),
            F.expr("sum(say) - sum(say * say) / sum(say) AS reach"),
        )
    )
    excess_variance, max_excess_variance = parent_stats.selectExpr(
        "sum(scatter - variance * chance)", "sum(variance * (reach - chance))"
    ).first()
    if max_excess_variance is None or max_excess_variance < 1e-9:
        return config.default_strength
    min_strength, max_strength = config.strength_range
    correlation = min(
        max(excess_variance / max_excess_variance, 1 / (max_strength + 1)),
        1 / (min_strength + 1),
    )
    return 1 / correlation - 1


def _wilson_lower_bound(rate: Column, sample_size: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile with the Wilson bound, which stays in [0, 1] unlike a normal approximation."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(
        F.greatest(rate * (1 - rate), F.lit(0.0)) / sample_size
        + z * z / (4 * sample_size * sample_size)
    )
    return (rate + z * z / (2 * sample_size) - margin) / (1 + z * z / sample_size)
