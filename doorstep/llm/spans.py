"""Utilities for scanning texts for spans and serializing the spans in a canonical format."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def scan_texts(
    texts: pa.Array,
    prefilter: str,
    scan_fn: Callable[[str], list],
    span_type: pa.DataType,
) -> pa.Array:
    """Return the matches of ``scan_fn`` in each text, converting only one text at a time to a Python string.

    ``prefilter`` is an RE2 pattern that must match somewhere in every text in which ``scan_fn`` can find a match. Arrow
    evaluates it in a single linear pass, so most texts never reach Python.
    """
    results = [[]] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
    ):
        results[row] = scan_fn(texts[row].as_py())
    return pa.array(results, pa.list_(span_type))


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(parts, ",")


def summarize_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return an ``n_<kind>`` count per base kind, a ``base_sha256`` digest of those spans, and all ``spans`` as text."""
    counts = [
        F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_spans_by_kind(spans, base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]
