"""Replace PII with keyed, format-preserving pseudonyms.

A card number becomes another number that passes the Luhn check, a date another valid date, and so on. A
pseudonym depends only on the key and the value, so equal values map consistently across documents and runs
without a lookup table or a shuffle.
"""

import re
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthrisk.llm.corpus import limit_arrow_batches
from hearthrisk.llm.feistel import KeyedPermutation
from hearthrisk.llm.personal_formats import PII_FORMATS, PiiFormat

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))

# A match must not start inside a word or number, or end inside a number.
_BEFORE = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_AFTER = r"(?!(?<=[0-9])\.?[0-9])"
# Cheap prefilter: every PII format contains one of these, while most prose does not.
_PII_PREFILTER_PATTERN = re.compile("[0-9@_]|AKIA|ASIA|sk-")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, preserving all rows and other columns.

    Values that fail validation, such as February 30, are left unchanged. Texts are scanned in full regardless of
    length, and null or empty texts pass through. IDs are not read, so they may be null or duplicated. An empty
    input produces an empty result.
    """
    return docs.withColumn(
        "text", _replace_pii(docs, KeyedPermutation(key), kinds)["text"]
    )


def pseudonymize_with_spans(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII like :func:`pseudonymize` and return (doc_id, text, n_replaced, spans) for each input row.

    Each span holds a pseudonym's PII kind and its start and end in the new text, as zero-based, end-exclusive
    code point offsets. Original values are never returned. Other input columns are dropped.
    """
    rewritten = docs.select(
        "doc_id", _replace_pii(docs, KeyedPermutation(key), kinds).alias("result")
    )
    return rewritten.select(
        "doc_id",
        "result.text",
        F.size("result.spans").alias("n_replaced"),
        "result.spans",
    )


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    Two date formats do not always round-trip: dates without leading zeros, and day-first dates with slashes.
    """
    return docs.withColumn(
        "text", _replace_pii(docs, KeyedPermutation(key, step=-1), kinds)["text"]
    )


class PiiRewriter:
    """Replaces values matching the given PII formats, scanning the text from left to right."""

    def __init__(
        self, permutation: KeyedPermutation, formats: Sequence[PiiFormat] = PII_FORMATS
    ):
        patterns = [f"(?:{fmt.context})({fmt.value})" for fmt in formats]
        self._permutation = permutation
        self._formats = [
            (fmt, re.compile(pattern + _AFTER))
            for fmt, pattern in zip(formats, patterns)
        ]
        self._any = re.compile(f"{_BEFORE}(?:{'|'.join(patterns)}){_AFTER}")

    def __call__(self, text: str | None) -> dict:
        """Return the rewritten ``text`` and the ``spans`` of its pseudonyms."""
        if not text or not _PII_PREFILTER_PATTERN.search(text):
            return {"text": text, "spans": []}
        parts = []
        spans = []
        input_offset = 0
        output_offset = 0
        for kind, start, end, pseudonym in self._replacements(text):
            parts += [text[input_offset:start], pseudonym]
            output_offset += start - input_offset + len(pseudonym)
            spans.append((kind, output_offset - len(pseudonym), output_offset))
            input_offset = end
        return {"text": "".join([*parts, text[input_offset:]]), "spans": spans}

    def _replacements(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        position = 0
        while candidate := self._any.search(text, position):
            position = candidate.start() + 1
            for fmt, pattern in self._formats:
                match = pattern.match(text, candidate.start())
                if match and (pseudonym := fmt.permute(match[1], self._permutation)):
                    yield fmt.kind, *match.span(1), pseudonym
                    position = match.end()
                    break


def _replace_pii(
    docs: DataFrame, permutation: KeyedPermutation, kinds: Collection[str]
) -> Column:
    if not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"Choose kinds from: {', '.join(PII_KINDS)}")
    limit_arrow_batches(docs.sparkSession)
    rewriter = PiiRewriter(
        permutation, [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    )

    @F.arrow_udf("text string, spans array<struct<kind string, start int, end int>>")
    def replace_values(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(rewriter, texts.to_pylist()),
            pa.struct({"text": pa.string(), "spans": _SPANS_TYPE}),
        )

    return replace_values(F.make_valid_utf8("text"))
