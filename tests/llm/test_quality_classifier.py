import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthrisk.llm import queries
from hearthrisk.llm.corpus import in_fold, read_documents, read_labels
from hearthrisk.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    filter_high_quality,
    predict_quality,
)
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    has_same_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.train_quality_model(read_documents(spark, data_dir), data_dir)


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_dir):
    scored_pdf = (
        queries.quality_scores(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert list(scored_pdf.predicted) == list(scored_pdf.score >= 0.7)
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.85
    assert np.mean((held_out_pdf.score - held_out_pdf.quality) ** 2) < 0.04


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, data_dir, model, tmp_path
):
    flipped_label = F.when(
        in_fold(*queries.QUALITY_HOLDOUT), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    read_labels(spark, data_dir).withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        queries.train_quality_model(
            read_documents(spark, data_dir).repartition(5), str(tmp_path)
        )
        == model
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    assert QualityModel.load(spark, f"{tmp_path}/model.json") == model


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    scored_rows = predict_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[0] == scores[1] and scores[10] == scores[11]
    filtered_df = filter_high_quality(docs_df, model, scores[10])
    assert filtered_df.columns == docs_df.columns
    assert has_same_rows(
        filtered_df.select("doc_id"),
        [(row.doc_id,) for row in scored_rows if row.score >= scores[10]],
    )


def test_fit_handles_edge_case_rows_and_labels(spark):
    labels = [
        (0, 0),
        (1, 0),
        (2, 0),
        (9, 1),
        (10, 1),
        (10, 1),
        (50, 1),
        (51, 1),
        (3, 0),
        (3, 1),
        (4, 7),
        (None, 0),
    ]
    fitted_model = fit_quality_model(
        make_documents_df(spark, make_edge_case_rows()),
        make_labels_df(spark, [*labels, (5, None), (999, 0)]),
    )
    assert np.isfinite(fitted_model.weights).all() and fitted_model.good_dictionary


def test_sample_respects_document_and_byte_limits(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"<{doc_id:03d}>" + "x" * 95) for doc_id in range(300)]
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    assert (
        fit_quality_model(docs_df, labels_df, sample_documents=7).good_dictionary.count(
            b"<"
        )
        == 7
    )
    assert (
        fit_quality_model(docs_df, labels_df, sample_bytes=550).bad_dictionary.count(
            b"<"
        )
        == 5
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, generate_text(1, 50)), (2, None)])
    scores_df = predict_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels))
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx([score, score])
