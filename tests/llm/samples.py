"""Small corpora, all made up for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "leaks",
        "root",
        "fingerprint",
        "bucket",
        "score",
        "quality",
        "count",
        "weight",
    ),
    *(
        "n_words",
        "n_tokens",
        "votes",
        "spans",
        "token_ids",
        "word",
        "row_id",
        "result",
        "_salt",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "ÄÖÜ İstanbul ẞ ǅ MIXED case\u00a0with\u2003other\x1cspaces\x85inside",
    "nul\x00byte and 😀 emoji 👩\u200d👩\u200d👧 and 漢字かな交じり文。次の文！",
    "it's they'll  I'M 'd 12,345.6\n\n\n  indented\t\ttabs   \n",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    vocab_rng = random.Random(0)
    syllables = "ba de ki lo mu ne or pa qui ro st th un ve".split()
    vocab = [
        "".join(vocab_rng.choices(syllables, k=1 + (rank > 5) + (rank > 40)))
        for rank in range(vocab_size)
    ]
    rng = random.Random(seed)
    words = rng.choices(
        vocab, [1 / (rank + 2) for rank in range(vocab_size)], k=num_words
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
        ).rstrip(" .\n")
        + "."
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows with edge-case texts, a long text, duplicate texts and rows, an id with two texts, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, long_text_words),
        generate_text(2, 120),
        generate_text(2, 120),
    ]
    extra_rows = [
        (50, generate_text(3, 120)),
        (50, generate_text(3, 120)),
        (51, generate_text(4, 60)),
        (51, generate_text(5, 60)),
        (-7, generate_text(6, 60)),
    ]
    return [*enumerate(texts), *extra_rows, (None, generate_text(7, 60)), (None, None)]


def make_documents_df(spark, rows, add_conflicting_columns: bool = True):
    """Build a multi-partition DataFrame of (doc_id, text) rows, with optional columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).repartition(3)
    return (
        docs_df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else docs_df
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall("[^\x20\x09-\x0d]+", text)


def has_same_rows(df, expected) -> bool:
    """Assert that a DataFrame contains exactly the expected tuples, in any order, and return True."""
    actual = sorted(map(tuple, df.collect()), key=repr)
    assert actual == sorted(map(tuple, expected), key=repr)
    return True
