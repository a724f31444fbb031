from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from hearthrisk.llm import queries, sharding
from tests.llm.samples import make_edge_case_rows, make_documents_df, has_same_rows

TEN_SHARDS = sharding.shard_names(10)


def test_lookup_table_is_balanced_and_order_independent():
    table = sharding.build_lookup_table(TEN_SHARDS)
    assert set(Counter(table).values()) == {6_553, 6_554}
    assert table == sharding.build_lookup_table(TEN_SHARDS[::-1])


def test_duplicate_shard_name_doubles_its_weight():
    assert Counter(sharding.build_lookup_table(["a", "b", "a"], 293)) == {
        "a": 196,
        "b": 97,
    }


def test_removing_a_shard_reassigns_few_other_slots():
    assignments = zip(
        sharding.build_lookup_table(TEN_SHARDS),
        sharding.build_lookup_table(TEN_SHARDS[1:]),
    )
    assert (
        sum(
            before != after and before != TEN_SHARDS[0] for before, after in assignments
        )
        < 0.01 * sharding.TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size",
    [(TEN_SHARDS, 100), (TEN_SHARDS, 7), ([], 7), ([""], 7), (TEN_SHARDS, 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, size)


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    def compute_slot(doc_id):
        if doc_id is None:
            return 42
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), 42)
        return int.from_bytes(digest, signed=True) % 101

    rows = make_edge_case_rows()
    table = sharding.build_lookup_table(TEN_SHARDS, 101)
    docs_df = make_documents_df(spark, rows).withColumns(
        {"slot": F.lit("old"), "Shard": F.lit("old")}
    )
    written_df = sharding.write_shards(
        docs_df, str(tmp_path / "shards"), TEN_SHARDS, size=101
    )
    expected = [
        (*row, compute_slot(row[0]), table[compute_slot(row[0])], "other")
        for row in rows
    ]
    assert has_same_rows(
        written_df.select("doc_id", "text", "slot", "shard", "key"), expected
    )
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("shards/shard=*")
    } == {f"shard={row[3]}" for row in expected}


def test_empty_input_returns_empty_shards(spark, tmp_path):
    assert sharding.write_shards(
        make_documents_df(spark, []), str(tmp_path / "shards"), TEN_SHARDS, size=101
    ).isEmpty()


def test_every_sample_document_is_assigned_exactly_once(spark, small_dir):
    assert sorted(
        row.doc_id for row in queries.shard_placement(spark, small_dir).collect()
    ) == list(range(200))
