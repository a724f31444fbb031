"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.llm.corpus import limit_arrow_batches, text_or_empty
from hearthrisk.llm.pre_tokens import (
    CHUNK_CHARS,
    SPLIT_PATTERN,
    chunk_text,
    resolve_tokenizer_path,
)

# tiktoken's regex engine overflows its stack on whitespace runs of about a million characters.
_MAX_LIBRARY_CHARS = 1 << 18
_DECODE_BATCH_SIZE = 1 << 16


def encode(
    docs: DataFrame,
    rank_file: str,
    chunk_chars: int = CHUNK_CHARS,
    and_decode: bool = False,
) -> DataFrame:
    """Return doc_id and token_ids for each row, matching tiktoken's encoding of the full text without special tokens.

    Long texts are encoded in chunks of about ``chunk_chars`` characters, split only where tokenization is
    unaffected. Null and empty texts yield no tokens. Duplicate rows and null ids are kept, extra columns are
    ignored, and empty input gives an empty result. ``and_decode`` adds the ``decoded`` column of :func:`decode`
    without needing a second Python worker per task.
    """
    ranks = _broadcast_ranks(docs.sparkSession, rank_file)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _build_encoding(ranks.value, SPLIT_PATTERN)
        for batch in batches:
            ids = [
                _encode(text, encoding, ranks.value, chunk_chars)
                for text in batch["text"].to_pylist()
            ]
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": pa.array(ids, pa.list_(pa.int32())),
                }
            )
            yield (
                encoded.append_column(
                    "decoded", _decode_batch(encoded["token_ids"], encoding)
                )
                if and_decode
                else encoded
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        encode_texts,
        "doc_id bigint, token_ids array<int>" + ", decoded binary" * and_decode,
    )


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` to raw bytes in a ``decoded`` column, replacing any existing column of that name.

    The bytes may not be valid UTF-8, since a token can contain part of a character. The result is null if the
    list is null, or contains a null or an id missing from the rank file.
    """
    ranks = _broadcast_ranks(encoded_df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _build_encoding(ranks.value, SPLIT_PATTERN)
        for id_lists in batches:
            yield _decode_batch(id_lists, encoding)

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a rank file, which has one line per token: its Base64-encoded bytes and its id."""
    lines = map(
        bytes.split,
        filter(None, resolve_tokenizer_path(rank_file).read_bytes().splitlines()),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{rank_file} cannot encode every text, since it lacks some single bytes"
        )
    return ranks


def _broadcast_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    limit_arrow_batches(spark)
    return spark.sparkContext.broadcast(read_ranks(rank_file))


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _encode(
    text: str, encoding: tiktoken.Encoding, ranks: dict[bytes, int], chunk_chars: int
) -> np.ndarray:
    encoded_chunks = [np.empty(0, np.uint32)]
    for chunk in chunk_text(text, chunk_chars):
        if len(chunk) <= _MAX_LIBRARY_CHARS:
            encoded_chunks.append(
                encoding.encode_to_numpy(chunk, disallowed_special=())
            )
        else:
            merge_only_encoding = _build_encoding(ranks, r"(?s).+")
            ids = (
                merge_only_encoding.encode_ordinary(match[0])
                for match in regex.finditer(SPLIT_PATTERN, chunk)
            )
            encoded_chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
    return np.concatenate(encoded_chunks).view(np.int32)


def _decode_batch(id_lists: pa.ListArray, encoding: tiktoken.Encoding) -> pa.Array:
    return pa.array([_decode(ids.values, encoding) for ids in id_lists], pa.binary())


def _decode(ids: pa.Array | None, encoding: tiktoken.Encoding) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    chunks = (
        ids.slice(start, _DECODE_BATCH_SIZE).to_numpy().tolist()
        for start in range(0, len(ids), _DECODE_BATCH_SIZE)
    )
    try:
        return b"".join(map(encoding.decode_bytes, chunks))
    except (KeyError, OverflowError):
        return None
