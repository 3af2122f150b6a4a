"""Secret scanning that uses ownership to distinguish likely live credentials from copied examples.

A real credential belongs to one owner. A value that appears under many owners, or in a large number of repositories,
was copied from documentation, a test or a template. The scan only outputs hashes of values, so no secret is persisted.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.documents import row_key, materialize_lookup, text_or_empty
from doorstep.llm.spans import scan_texts
from doorstep.sources.workspace import materialize

# Matches of these kinds are reported regardless of their verdict.
BASE_KINDS = ("assign", "access", "hex")
LIVE = "live"

# Generic credential patterns, plus the published token formats of common services. Group 1 captures the value.
_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f]{16,})",
    "service": r"\b((?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,})",
    "bearer": r"\bBearer +([A-Za-z0-9+/_.~=-]{20,})",
    "url": r"://[^\s:/@]*:([^\s/@]{8,})@",
    "private_key": r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{38,}[A-Za-z0-9+/=])",
}
# Checked after matching rather than in the regex, so a short value is not rescanned for a nested assignment.
_MIN_ASSIGNED_CHARS = 12
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx|\$\{|\{\{"
)
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_hash": pa.binary(),
        "random": pa.bool_(),
    }
)


@dataclass(frozen=True)
class OwnershipRule:
    """Thresholds for classifying a value as a live credential.

    The value may have at most ``max_owners`` owners and appear in at most ``max_repositories`` repositories. It must
    also look random: no placeholder word, both letters and digits, and at least ``min_entropy`` bits per character.
    """

    max_owners: int = 1
    max_repositories: int = 50
    min_entropy: float = 3.0


def scan_secrets(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    rule: OwnershipRule = OwnershipRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its ``spans`` and counts of live (``n_live``) and copied (``n_copied``) values.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Matches of the base kinds are always
    included. A value matched by any pattern, base or not, gets a span of kind ``live`` if it satisfies ``rule``. Spans
    are sorted by start offset, then by kind: assign, access, hex, live.

    Null or empty texts have no spans, and texts are never truncated. All null owners count as one owner, and an owner's
    null repositories count as one repository. Duplicate rows do not affect the counts, and each gets its own output
    row, as do rows with null ids. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    scanned = _scan_documents(docs, owner_col, repository_col, rule, id_col, text_col)
    verdicts = materialize_lookup(
        _aggregate_ownership(scanned, rule).select("value_hash", "verdict"), "verdicts"
    )
    values = (
        scanned.select("key", F.inline("values"))
        .select("key", "start", "end", "value_hash")
        .distinct()
    )
    is_live = F.col("verdict") == LIVE
    doc_findings = (
        values.join(verdicts, "value_hash")
        .groupBy("key")
        .agg(
            F.collect_list(
                F.when(is_live, F.struct(F.lit(LIVE).alias("kind"), "start", "end"))
            ).alias("live"),
            F.count_if(is_live).alias("n_live"),
            F.count_if(F.col("verdict") == "copied").alias("n_copied"),
        )
    )
    return scanned.join(
        materialize_lookup(doc_findings, "judged"), "key", "left"
    ).select(
        F.col("key.id").alias(id_col),
        _sort_spans(F.concat("base", F.coalesce("live", F.array()))).alias("spans"),
        F.zeroifnull("n_live").alias("n_live"),
        F.zeroifnull("n_copied").alias("n_copied"),
    )


def compute_secret_ownership(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    rule: OwnershipRule = OwnershipRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the SHA-256 ``value_hash``, ``n_owners``, ``n_repositories`` and ``verdict`` of each distinct value.

    The verdict is ``copied`` if the value exceeds the owner or repository limit, otherwise ``live`` if it looks random,
    and otherwise ``unlikely``. Nulls and duplicate rows are handled as in :func:`scan_secrets`.
    """
    return _aggregate_ownership(
        _scan_documents(docs, owner_col, repository_col, rule, id_col, text_col), rule
    )


def _scan_documents(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    rule: OwnershipRule,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Extract each row's ``base`` spans and hashed ``values``, materialized so that the texts are scanned only once."""
    prefilter_pattern = "|".join(_PATTERNS.values())
    min_entropy = rule.min_entropy

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, value_hash: binary, random: boolean>>"
    )
    def find_candidates_udf(texts: pa.Array) -> pa.Array:
        return scan_texts(
            texts,
            prefilter_pattern,
            lambda text: _find_candidates(text, min_entropy),
            _CANDIDATE_TYPE,
        )

    candidates = docs.select(
        row_key(docs, id_col, text_col).alias("key"),
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        find_candidates_udf(text_or_empty(text_col)).alias("found"),
    )
    base_expr = "transform(filter(found, span -> span.value_hash IS NULL), span -> struct(span.kind, span.start, span.end))"
    values_expr = "filter(found, span -> span.value_hash IS NOT NULL)"
    return materialize(
        candidates.withColumns(
            {"base": F.expr(base_expr), "values": F.expr(values_expr)}
        ).drop("found"),
        "candidates",
    )


def _aggregate_ownership(scanned: DataFrame, rule: OwnershipRule) -> DataFrame:
    """Aggregate in stages (repository, owner, value) so that a value found in every file does not become a hot key."""
    occurrences = scanned.select("owner", "repository", F.inline("values"))
    per_repository = occurrences.select(
        "value_hash", "random", "owner", "repository"
    ).distinct()
    per_owner = per_repository.groupBy("value_hash", "random", "owner").count()
    per_value = per_owner.groupBy("value_hash", "random").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    is_copied = (F.col("n_owners") > rule.max_owners) | (
        F.col("n_repositories") > rule.max_repositories
    )
    verdict = (
        F.when(is_copied, "copied").when(F.col("random"), LIVE).otherwise("unlikely")
    )
    return per_value.select(
        "value_hash", "n_owners", "n_repositories", verdict.alias("verdict")
    )


def _sort_spans(spans: Column) -> Column:
    kind_order = F.lit([*BASE_KINDS, LIVE])

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(kind_order, span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _find_candidates(text: str, min_entropy: float) -> list[tuple]:
    """Return the base-kind matches plus the offsets and hash of each value, deduplicated across patterns."""
    candidates, values_by_span = [], {}
    for kind, pattern in _PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if kind == "assign" and len(match[1]) < _MIN_ASSIGNED_CHARS:
                continue
            values_by_span[match.span(1)] = match[1]
            if kind in BASE_KINDS:
                candidates.append((kind, *match.span(), None, None))
    for (start, end), value in values_by_span.items():
        digest = hashlib.sha256(value.encode()).digest()
        candidates.append(
            ("value", start, end, digest, _is_high_entropy_secret(value, min_entropy))
        )
    return candidates


def _is_high_entropy_secret(value: str, min_entropy: float) -> bool:
    char_counts = Counter(value)
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in char_counts.values()
    )
    has_digit_and_letter = any(map(str.isdigit, char_counts)) and any(
        map(str.isalpha, char_counts)
    )
    return (
        has_digit_and_letter
        and entropy >= min_entropy
        and not _PLACEHOLDER_PATTERN.search(value)
    )
