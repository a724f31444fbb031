import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthrisk.llm import bpe, queries
from hearthrisk.llm.corpus import read_documents
from hearthrisk.llm.pre_tokens import (
    SPLIT_PATTERN,
    load_tokenizer,
    chunk_text,
    resolve_tokenizer_path,
)
from hearthrisk.llm.token_counts import count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    has_same_rows,
)

# The last two are letters only in the newest versions of Unicode.
FRAGMENTS = [
    *"  \n\t\x1c\x85\u00a0\u3000'astrelvmdZ19٣.!é\u0301漢。😀▁",
    "<|endoftext|>",
    "<s>",
    "\u088f",
    "\ua7ce",
]


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def reference_token_counter(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def encoding():
    ranks = bpe.read_ranks(queries.RANK_FILE)
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_pre_token_piece_counts_sum_to_reference_count(name):
    path = resolve_tokenizer_path(name)
    reference_count = reference_token_counter(name)
    tokenizer = load_tokenizer(path.suffix, path.read_bytes())
    texts = [*EDGE_CASE_TEXTS[1:], *generate_random_texts(3_000)]
    pre_tokens, pre_token_indices, text_indices = tokenizer.split_all(pa.array(texts))
    piece_counts = np.array(
        [tokenizer.count_pieces(pre_token) for pre_token in pre_tokens.to_pylist()]
    )
    for text, count in zip(
        texts,
        np.bincount(text_indices, piece_counts[pre_token_indices], len(texts)),
        strict=True,
    ):
        assert count == reference_count(text), ascii(text)
    assert [len(part) for part in tokenizer.split_all(pa.array(["", ""]))] == [0, 0, 0]


@pytest.mark.parametrize("common", [0, 50])
def test_edge_case_token_counts_are_independent_of_broadcast_size(spark, common):
    rows = [*make_edge_case_rows(), *enumerate(generate_random_texts(50), 100)]
    reference_count = reference_token_counter(queries.TOKENIZER)
    counts_df = count_tokens(make_documents_df(spark, rows), queries.TOKENIZER, common)
    assert has_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), reference_count(text))
            for doc_id, text in rows
        ],
    )


def test_sample_corpus_token_counts_match_reference(spark, small_dir):
    reference_count = reference_token_counter(queries.TOKENIZER)
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()), reference_count(text), reference_count(text) > 512)
        for doc_id, text in rows
    ]
    assert has_same_rows(queries.token_counts(spark, small_dir), expected)


def test_chunking_preserves_pre_token_boundaries():
    for text in generate_random_texts(3_000):
        pre_tokens = [
            match
            for chunk in chunk_text(text, 1)
            for match in regex.findall(SPLIT_PATTERN, chunk)
        ]
        assert pre_tokens == regex.findall(SPLIT_PATTERN, text)


def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, encoding):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_random_texts(300), 100),
        (99, "ab1" * 100_000),
    ]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), queries.RANK_FILE, chunk_chars=5),
        queries.RANK_FILE,
    )
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert has_same_rows(decoded_df, expected)


def test_whitespace_run_too_long_for_tiktoken_round_trips(spark):
    text = "a" + " " * 1_500_000 + "b"
    row = (
        queries.encode_with_digests(make_documents_df(spark, [(1, text)]))
        .drop("token_ids")
        .first()
    )
    assert (row.n_tokens, row.decoded_sha256) == (
        1_500_001,
        hashlib.sha256(text.encode()).hexdigest(),
    )


def test_decode_preserves_partial_characters_and_returns_null_for_invalid_ids(
    spark, encoding
):
    partial_ids = encoding.encode_ordinary("😀")[:1]
    rows = [
        (partial_ids, "old"),
        ([10**6], "old"),
        ([-1], "old"),
        ([1, None], "old"),
        (None, "old"),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>, decoded string"),
        queries.RANK_FILE,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "😀".encode()[:3],
        None,
        None,
        None,
        None,
    ]


def test_sample_corpus_digests_match_reference(spark, small_dir, encoding):
    def build_expected_row(doc_id, text):
        token_ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, token_ids)), text)
        )
        return doc_id, len(token_ids), *digests

    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    assert has_same_rows(
        queries.bpe_round_trip(spark, small_dir),
        [build_expected_row(*row) for row in rows],
    )


def test_empty_input_returns_no_tokens(spark):
    assert count_tokens(make_documents_df(spark, []), queries.TOKENIZER).isEmpty()
    assert queries.encode_with_digests(make_documents_df(spark, [])).isEmpty()
