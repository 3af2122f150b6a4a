"""Secret detection matches reference regexes, and secrets are classified by ownership. All credentials are synthetic."""

import hashlib
import random
import re

from doorstep.llm.queries import secret_spans
from doorstep.llm.secret_scan import (
    OwnershipRule,
    scan_secrets,
    compute_secret_ownership,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    sample_texts,
)
from tests.tables import make_df

FILE_SCHEMA = "doc_id bigint, owner string, repository string, text string"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text: str) -> list[str]:
    matches = [
        (match, kind)
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for m, kind in sorted(matches, key=lambda item: item[0].start())
    ]


def made_up(seed: int) -> str:
    return "".join(
        random.Random(seed).choices("GHJKMNPQRSTVWXYZghjkmnpq23456789", k=24)
    )


def test_base_spans_match_reference_regexes(spark, medium_tables, tmp_path):
    rng = random.Random(5)
    fragments = [
        *"=: \"'é\nZ",
        "token",
        "token=",
        "API_KEY",
        "to\u212aen",
        "AKIA",
        "ABCDEFG1234",
        "0123abcd",
        "\U0001f3e0",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret = 0123456789abcdef",
        *random_texts,
        *sample_texts(medium_tables),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted_by_id(secret_spans(spark, str(tmp_path))), texts, strict=True
    ):
        expected, spans = reference_spans(text or ""), [
            span for span in row["spans"].split(",") if span
        ]
        assert [span for span in spans if not span.startswith("live")] == expected, text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )
        assert spans == sorted(spans, key=lambda span: int(span.split(":")[1]))


def test_random_looking_secret_with_single_owner_is_live(spark, like_a_cluster):
    single_owner, copied, template, unowned = map(made_up, range(4))
    rows = [
        *[(0, "ann", "site", f"token = {single_owner}")] * 2,
        (1, "ann", "tools", f"Bearer {single_owner}"),
        (2, "ann", "site", f"token = {copied}"),
        (3, "bob", "site", f"secret: '{copied}'"),
        *((4 + i, "eve", f"fork{i}", f"token = {template}") for i in range(3)),
        (7, "eve", "docs", "token = your_token_here_1234 password = aaaaaaaaaaaa1"),
        *((8 + i, None, None, f"https://me:{unowned}@example.com") for i in range(2)),
    ]
    docs = make_df(spark, rows, FILE_SCHEMA)
    rule = OwnershipRule(max_repositories=2)
    scanned = collect_sorted_by_id(scan_secrets(docs, "owner", "repository", rule))
    live_counts = [(1, 0)]
    copied_counts = [(0, 1)]
    zero_counts = [(0, 0)]
    assert [
        (row["n_live"], row["n_copied"]) for row in scanned
    ] == live_counts * 3 + copied_counts * 5 + zero_counts + live_counts * 2
    assert [tuple(span.values()) for span in scanned[0]["spans"]] == [
        ("assign", 0, 32),
        ("live", 8, 32),
    ]
    assert [tuple(span.values()) for span in scanned[2]["spans"]] == [("live", 7, 31)]
    assert [span["kind"] for span in scanned[3]["spans"]] == ["assign"]

    ownership = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            compute_secret_ownership(docs, "owner", "repository", rule)
        )
    }
    actual = [
        ownership[hashlib.sha256(secret.encode()).digest()]
        for secret in (single_owner, copied, template, unowned)
    ]
    assert actual == [
        (1, 2, "live"),
        (2, 2, "copied"),
        (1, 3, "copied"),
        (1, 1, "live"),
    ]


def test_detects_service_tokens_and_private_keys(spark):
    texts = [
        f"use ghp_{made_up(1)} here",
        f"-----BEGIN PRIVATE KEY-----\n{made_up(2)}\n{made_up(3)}\n-----END",
    ]
    scanned = collect_sorted_by_id(
        scan_secrets(make_documents(spark, texts), "source", "doc_id")
    )
    values = [
        text[span["start"] : span["end"]]
        for text, row in zip(texts, scanned)
        for span in row["spans"]
    ]
    assert values == [f"ghp_{made_up(1)}", f"{made_up(2)}\n{made_up(3)}"]
