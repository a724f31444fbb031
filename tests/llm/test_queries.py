"""Check that every query returns one row per document for edge-case, null and empty inputs."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthrisk.llm import queries
from tests.llm.samples import make_edge_case_rows, make_documents_df

QUERIES = (
    queries.simhash_groups,
    queries.shard_placement,
    queries.token_counts,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.repeat_removal,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.pseudonymized_texts,
    queries.rule_verdicts,
)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(500), [(1, None), (2, None)], []],
    ids=["awkward", "null", "empty"],
)
def test_queries_return_one_row_per_document(spark, small_dir, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)

    def collect_doc_ids(query) -> list:
        return sorted(
            (row.doc_id for row in query(spark.newSession(), str(tmp_path)).collect()),
            key=str,
        )

    with ThreadPoolExecutor(4) as pool:
        ids_by_query = dict(zip(QUERIES, pool.map(collect_doc_ids, QUERIES)))
    assert ids_by_query == dict.fromkeys(
        QUERIES, sorted((doc_id for doc_id, _ in rows), key=str)
    )
