"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmlake.llm.batches import to_list_array, sanitize_utf8, with_batch_columns

# Pre-tokenization pattern used to train the rank files: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A SPLIT_PATTERN match never crosses from non-whitespace into whitespace, or from a letter or digit into punctuation.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?。，、]")


class _LazyEncodings:
    """Builds tiktoken's much larger tables from the ranks on first use, so only workers that need them do so."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks

    @cached_property
    def by_pattern(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "by pattern",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )


class Tokenizer:
    """BPE tokenizer for DataFrame columns, backed by a rank file that is read once and broadcast.

    Special tokens are not supported; their strings are encoded as ordinary text. Text is passed to
    tiktoken in chunks of about ``chunk_chars`` characters, split at boundaries that don't affect the tokens.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, chunk_chars: int = 16_384
    ) -> None:
        self._encodings = spark.sparkContext.broadcast(
            _LazyEncodings(read_ranks(rank_file))
        )
        self._chunk_chars = chunk_chars

    def encode(self, documents_df: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token IDs of the full ``text``. Null or empty text yields an empty array."""
        encodings = self._encodings
        chunk_chars = self._chunk_chars

        def encode_chunk(chunk: str) -> np.ndarray:
            if len(chunk) <= 2 * chunk_chars:
                return encodings.value.by_pattern.encode_to_numpy(
                    chunk, disallowed_special=()
                )
            # No safe boundary was nearby. Pre-tokenize here, since input such as a very long
            # whitespace run overflows tiktoken's regex engine.
            pre_tokens = regex.findall(SPLIT_PATTERN, chunk)
            unsplit_encoding = encodings.value.unsplit
            return np.concatenate(
                [
                    unsplit_encoding.encode_to_numpy(pre_token, disallowed_special=())
                    for pre_token in pre_tokens
                ]
            )

        def encode_text(text: str) -> np.ndarray:
            return np.concatenate(
                [
                    np.empty(0, np.uint32),
                    *map(encode_chunk, split_at_safe_boundaries(text, chunk_chars)),
                ]
            )

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return [
                to_list_array(
                    [encode_text(text) for text in texts.to_pylist()], np.int32
                )
            ]

        return with_batch_columns(
            documents_df, encode_batch, "ids array<int>", sanitize_utf8("text")
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the raw bytes of each row's ``ids``.

        The result is binary because a slice of tokens may end in the middle of a character. It is null
        if the array is null or contains a null or unknown ID.
        """
        encodings = self._encodings

        def decode_ids(ids: pa.ListScalar) -> bytes | None:
            if not ids.is_valid or ids.values.null_count:
                return None
            try:
                return encodings.value.by_pattern.decode_bytes(
                    ids.values.to_numpy().tolist()
                )
            except (KeyError, OverflowError):
                return None

        return with_batch_columns(
            encoded_df,
            lambda ids: [list(map(decode_ids, ids))],
            "decoded binary",
            col("ids"),
        )


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read BPE ranks from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` into chunks, each ending at the first safe boundary after ``chunk_chars`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_chars)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end
