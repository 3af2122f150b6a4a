"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, PII masking and tokenization.

Each stage takes a Spark session, the previous stage's output and the input directory. All but the last preserve the
input schema, so extra columns pass through until tokenization, regardless of their names.
Every stage processes texts without truncation, leaves nulls in other columns unchanged, and supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.byte_bpe import ByteBpe
from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.pii import mask_pii
from doorstep.llm.queries import ENCODING_VOCABULARY
from doorstep.llm.repetition import drop_repetitive
from doorstep.llm.segments import resolve_tokenizer_path
from doorstep.llm.simhash import drop_near_duplicates
from doorstep.sources.tables import read_input
from doorstep.sources.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive.

    Null and empty texts are dropped, a ratio equal to its threshold passes, and duplicate rows are checked separately.
    """
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows collapse to one, null ids sort last, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Rows with null or duplicate ids are evaluated on their own text.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute ``n_chars`` if the column exists.

    All rows are preserved, including duplicates, and null texts stay null.
    """
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded ``text``.

    Produces one row per input row, including duplicates. Null and empty texts have no tokens.
    """
    tokenizer = ByteBpe.from_ranks(spark, resolve_tokenizer_path(ENCODING_VOCABULARY))
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    text = F.col("decoded").cast("string").alias("text")
    return tokenizer.encode(docs, round_trip=True).select(
        "doc_id", "ids", n_tokens, text
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("pii_masking", personal_data),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
