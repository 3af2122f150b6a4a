"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library. Requires no shuffle."""

import base64
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)
from tokenizers import Tokenizer, models, pre_tokenizers

from doorstep.frames import ColumnOrName, as_column
from doorstep.llm.batches import (
    iter_chunks,
    from_byte_buffer,
    to_byte_buffer,
    prefix_sum,
    iter_text_chunks,
)
from doorstep.llm.documents import text_or_empty
from doorstep.llm.segments import (
    SegmentCache,
    read_vocabulary,
    bytes_to_unicode,
    split_segments,
    unicode_to_bytes,
)

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer with a segment ``encoder`` and a broadcast id-to-token vocabulary, ``spellings``."""

    encoder: SegmentCache
    spellings: Broadcast

    @classmethod
    def from_ranks(cls, spark: SparkSession, path: str | Path) -> "ByteBpe":
        """Load a ``.tiktoken`` rank file into a tokenizer that matches tiktoken with the GPT-2 split pattern.

        The format has no merge list: adjacent tokens merge if their concatenation is a token, lowest rank first.
        The equivalent merge list for the tokenizers library is every split of a token into two tokens, in rank order.
        """
        lines = (
            line.split() for line in read_vocabulary(path).splitlines() if line.strip()
        )
        ranks = {
            bytes_to_unicode(base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        splits = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        if not ranks.keys() >= set(bytes_to_unicode(bytes(range(256)))):
            raise ValueError(f"{path} lacks a token for some byte.")
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        vocab = [tokenizer.id_to_token(rank) for rank in range(max(ranks.values()) + 1)]
        encoder = SegmentCache(spark, tokenizer, _encode_segment, pa.large_binary())
        return cls(encoder, spark.sparkContext.broadcast(vocab))

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        round_trip: bool = False,
    ) -> DataFrame:
        """Return each row's token ``ids`` with their code point offsets, ``starts`` and ``ends`` (exclusive).

        ``packed`` holds the same ids as little-endian unsigned 32-bit integers, the format used for training.
        If a character is split across tokens, each token's span includes it. Special tokens are neither added nor
        recognized. Null and empty texts have no tokens, texts are never truncated, and duplicate rows and null ids
        get no special handling. Other columns are ignored regardless of their names, and empty input produces
        empty output.

        ``round_trip`` adds a binary ``decoded`` column. It matches the output of :meth:`decode_bytes` but avoids
        a second Python worker per task.
        """
        encoder = self.encoder
        vocab_broadcast = self.spellings
        text_df = docs.select(
            F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        fields = [
            StructField(name, ArrayType(IntegerType()))
            for name in ("ids", "starts", "ends")
        ]
        schema = StructType(
            [StructField(id_col, text_df.schema["id"].dataType), *fields]
        ).add("packed", BinaryType())
        if round_trip:
            schema.add("decoded", BinaryType())

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decode_table = _build_decode_table(vocab_broadcast.value)
            token_sizes = pc.binary_length(decode_table).to_numpy()
            for batch in batches:
                for chunk in iter_text_chunks(batch["text"]):
                    columns = _encode_batch(batch["text"][chunk], encoder, token_sizes)
                    if round_trip:
                        columns.append(
                            _decode_batch(columns[0], decode_table).cast(pa.binary())
                        )
                    yield pa.record_batch([batch["id"][chunk], *columns], schema.names)

        return text_df.mapInArrow(encode_batches, schema)

    def decode_bytes(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes, and null or unknown ids yield U+FFFD."""
        vocab_broadcast = self.spellings

        @F.arrow_udf("binary")
        def decode_ids(batch: pa.Array) -> pa.Array:
            table = _build_decode_table(vocab_broadcast.value)
            return pa.concat_arrays(
                [
                    _decode_batch(batch[chunk], table)
                    for chunk in iter_chunks(pc.list_value_length(batch))
                ]
            )

        return decode_ids(as_column(ids))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to a string.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids start
        or end mid-character, as can happen after slicing, the partial character becomes U+FFFD.
        """
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))


def _encode_segment(tokenizer: Tokenizer, segment: str) -> bytes:
    """Encode a segment as packed int32 ids, so Arrow's contiguous buffer holds the ids of a whole text."""
    return array("i", tokenizer.encode(segment, add_special_tokens=False).ids).tobytes()


def _encode_batch(
    texts: pa.Array, encoder: SegmentCache, token_sizes: np.ndarray
) -> list[pa.Array]:
    segments, text_offsets = split_segments(texts)
    packed, segment_offsets = to_byte_buffer(encoder.answers(segments))
    ids = packed.view(np.int32)
    id_offsets = segment_offsets[text_offsets] // ids.itemsize

    data, byte_offsets = to_byte_buffer(texts)
    cumulative_chars = prefix_sum((data & 0xC0) != 0x80)
    text_start = np.repeat(cumulative_chars[byte_offsets[:-1]], np.diff(id_offsets))
    token_offsets = prefix_sum(token_sizes[ids])
    starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - text_start
    ends = cumulative_chars[token_offsets[1:]] - text_start
    list_offsets = pa.array(id_offsets, pa.int32())
    arrays = [
        pa.ListArray.from_arrays(list_offsets, pa.array(values, pa.int32()))
        for values in (ids, starts, ends)
    ]
    return [
        *arrays,
        from_byte_buffer(
            ids.astype("<u4"), id_offsets * ids.itemsize, pa.large_binary()
        ).cast(pa.binary()),
    ]


def _build_decode_table(vocab: list[str | None]) -> pa.Array:
    """Build the id-to-bytes table by inverting the byte-to-Unicode mapping. The last entry is for unknown ids."""
    token_bytes = [
        unicode_to_bytes(token) if token else _REPLACEMENT_BYTES for token in vocab
    ]
    return pa.array([*token_bytes, _REPLACEMENT_BYTES], pa.large_binary())


def _decode_batch(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    data, token_offsets = to_byte_buffer(
        decode_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    list_offsets = prefix_sum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return from_byte_buffer(data, token_offsets[list_offsets], pa.large_binary())
