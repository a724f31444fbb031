import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthrisk.llm import bpe, pseudonyms, queries
from hearthrisk.llm.corpus import read_benchmark, read_documents
from hearthrisk.llm.decontamination import detect_contamination
from hearthrisk.llm.scratch import materialize
from hearthrisk.llm.simhash import group_near_duplicates
from tests.llm.samples import make_edge_case_rows, make_documents_df, has_same_rows


def collect_doc_ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    docs_df = read_documents(spark, data_dir)
    filtered_df, deduped_df, decontaminated_df, pseudonymized_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        stage_df.dtypes == docs_df.dtypes
        for stage_df in (filtered_df, deduped_df, decontaminated_df, pseudonymized_df)
    )
    assert (
        docs_df.count()
        > filtered_df.count()
        > deduped_df.count()
        > decontaminated_df.count()
        > 0.6 * docs_df.count()
    )
    assert collect_doc_ids(filtered_df) == collect_doc_ids(
        queries.quality_scores(spark, data_dir).filter("predicted = 1")
    )
    assert collect_doc_ids(deduped_df) == collect_doc_ids(
        group_near_duplicates(filtered_df).filter("doc_id = component_id")
    )
    assert collect_doc_ids(decontaminated_df) == collect_doc_ids(
        detect_contamination(deduped_df, read_benchmark(spark, data_dir)).filter(
            "not contaminated"
        )
    )
    assert not pseudonymized_df.exceptAll(decontaminated_df).isEmpty()
    assert has_same_rows(
        pseudonyms.depseudonymize(pseudonymized_df, queries.get_pseudonym_key(spark)),
        decontaminated_df.collect(),
    )
    decoded_df = bpe.decode(encoded_df, queries.RANK_FILE).select(
        "doc_id", F.col("decoded").cast("string")
    )
    assert has_same_rows(
        decoded_df, pseudonymized_df.select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, small_dir, rows):
    docs_df = materialize(
        make_documents_df(spark, rows).withColumn(
            "n_chars", F.lit(None).cast("bigint")
        ),
        "test",
    )
    *filters, encode = (stage for _, stage in corpus_pipeline.STAGES)
    for stage in filters:
        output_df = materialize(stage(spark, docs_df, small_dir), "test")
        assert output_df.dtypes == docs_df.dtypes
        assert {
            tuple(row) for row in output_df.select("doc_id", "text").collect()
        } <= set(rows)
    assert len(encode(spark, docs_df, small_dir).collect()) == len(rows)
