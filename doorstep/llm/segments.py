"""Shared utilities for byte-level tokenizers: vocabulary files, the byte-to-Unicode mapping and text segmentation.

Segments encode independently. Most are a word with its leading space, and most words recur, so each distinct segment is
processed once and Arrow copies the result to every occurrence.
"""

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, punctuation
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from doorstep.llm.batches import from_byte_buffer, to_byte_buffer, isin_bytes

MAX_FILE_BYTES = 64 << 20

# A byte-level vocabulary represents each byte as one character. Visible Latin-1 characters map to themselves, and the
# remaining bytes map to consecutive code points starting at 256.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CHARACTER = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_ASCII_SPACES = b" \t\n\v\f\r"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_MAX_CACHED_SEGMENTS = 300_000
_MAX_CACHED_SEGMENT_LENGTH = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, by default the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def read_vocabulary(path: str | Path) -> str:
    """Read a vocabulary file as text. Its size is capped because it is broadcast; executors need no local copy."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    return Path(path).read_text(encoding="utf-8")


def bytes_to_unicode(data: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return data.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def unicode_to_bytes(token: str) -> bytes:
    """Convert a vocabulary string back to bytes. Inverse of :func:`bytes_to_unicode`."""
    return token.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all segments and the ``len(texts) + 1`` offsets that delimit each text's segments.

    The byte-level pre-tokenization regex always starts a new match at the last whitespace before non-whitespace, and at
    punctuation that follows a letter. It treats these boundaries like the end of a text, so splitting there does not
    change any match.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = isin_bytes(data[:-1], _ASCII_SPACES) & ~isin_bytes(
        data[1:], _ASCII_SPACES + _UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary[1:-1] |= isin_bytes(data[:-1], ascii_letters.encode()) & isin_bytes(
        data[1:], punctuation.encode()
    )
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, segment_offsets, pa.large_string()), np.searchsorted(
        segment_offsets, text_offsets
    )


class SegmentCache:
    """Applies ``compute(model, segment)`` in tasks, caching the results for a bounded number of short segments.

    An empty cache is broadcast along with the model, so each Python worker populates its own copy and reuses it across
    tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Any,
        compute: Callable[[Any, str], Any],
        kind: pa.DataType,
    ) -> None:
        self._shared = spark.sparkContext.broadcast((model, {}))
        self._compute, self._kind = compute, kind

    def answers(self, segments: pa.Array) -> pa.Array:
        """Return the result for each segment, looking up each distinct segment only once."""
        model, cache = self._shared.value

        def compute_and_cache(segment: str) -> Any:
            result = self._compute(model, segment)
            if (
                len(cache) < _MAX_CACHED_SEGMENTS
                and len(segment) <= _MAX_CACHED_SEGMENT_LENGTH
            ):
                cache[segment] = result
            return result

        encoded = segments.dictionary_encode()
        distinct_segments = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = [
            cache.get(segment) or compute_and_cache(segment)
            for segment in distinct_segments
        ]
        return pa.array(results, self._kind).take(encoded.indices)
