"""Small test corpora. All texts here, including the corrupted ones, are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.tables import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two\twords\n",
    "no\u00a0break and\u2003wide \u3000spaces\x85 \x1c\x1f end \u00a0",
    "ÀÉİß \U0001f3e0\U0001f3e0 日本語のテキスト e\u0301 \x00 \ufeff",
    "it's  'tis,'ll   I'M \n\n\nx.'re 1234,5 <|endoftext|> a  <|endoftext|><|endoftext|>",
    "x" * 30_000,
]


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(
        spark,
        [
            (i, text, "en", "web", text and len(text) or None)
            for i, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


def sample_texts(tables_dir: str) -> list[str]:
    """Read the text of each sample document in ``tables_dir``."""
    return pq.read_table(f"{tables_dir}/documents.parquet")["text"].to_pylist()


def make_unique_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that, in practice, have no repeated n-grams and no overlap with other seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=7)) for _ in range(num_words)]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect rows as dicts, sorted by ``id_col``."""
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[id_col])
