"""Predefined queries over a directory with the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each query applies one operator to a whole table. Vocabulary files are read from the ``TOKENIZER_DIR`` directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import pii, secret_scan
from doorstep.llm.byte_bpe import ByteBpe
from doorstep.llm.decontamination import flag_contaminated
from doorstep.llm.repetition import evaluate_repetition
from doorstep.llm.segments import resolve_tokenizer_path
from doorstep.llm.simhash import find_near_duplicate_groups
from doorstep.llm.spans import summarize_spans
from doorstep.llm.token_counts import count_tokens
from doorstep.llm.toxicity import fit_toxicity
from doorstep.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_urls_by_rules,
)
from doorstep.sources.tables import read_input

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using rule-labeled pages to compute host reputation."""
    pages = read_input(spark, input_dir, "pages")
    return classify_urls(pages, label_urls_by_rules(pages, URL_RULES), URL_RULES)


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan documents for credentials, treating each document as a repository and its source as the owner."""
    scanned = secret_scan.scan_secrets(
        read_input(spark, input_dir, "documents"), "source", "doc_id"
    )
    return scanned.select(
        "doc_id",
        *summarize_spans(F.col("spans"), secret_scan.BASE_KINDS),
        "n_live",
        "n_copied"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, allowing for a few word substitutions."""
    return flag_contaminated(
        read_input(spark, input_dir, "documents"),
        read_input(spark, input_dir, "benchmark"),
    )


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of both results and counts of tokens and covered code points."""
    tokenizer = ByteBpe.from_ranks(spark, resolve_tokenizer_path(ENCODING_VOCABULARY))
    return tokenizer.encode(
        read_input(spark, input_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("ends", F.lit(-1)))
        .cast("long")
        .alias("covered_chars"),
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents longer than 512 tokens."""
    return count_tokens(
        read_input(spark, input_dir, "documents"),
        resolve_tokenizer_path(COUNTING_VOCABULARY),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_input(spark, input_dir, "documents")
    scores = fit_toxicity(
        docs, read_input(spark, input_dir, "labels").filter(~held_out)
    ).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def repetition_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the repetition filter."""
    return evaluate_repetition(read_input(spark, input_dir, "documents"))


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_input(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect email and IP addresses and card, phone, bank account and national ID numbers in each document."""
    detections = pii.detect_pii(read_input(spark, input_dir, "documents"))
    return detections.select("doc_id", *summarize_spans(F.col("spans"), pii.BASE_KINDS))
