"""Loan preprocessing jobs: feature engineering, imputation, encoding, scaling, splitting and class weighting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.features import (
    NUMERIC_FEATURES,
    derived_features,
    has_zero_denominator,
)
from hearthrisk.functions.numbers import finite_or_null
from hearthrisk.functions.risk import LABEL, is_labelled
from hearthrisk.operators import encoding, splitting
from hearthrisk.operators.columns import compute_column_moments
from hearthrisk.operators.imputation import compute_medians
from hearthrisk.operators.scaling import Scaler, fit_scaler, scaled_columns
from hearthrisk.operators.scoring import (
    input_columns,
    with_features,
    with_imputed_features,
)
from hearthrisk.operators.segments import quantile_bin
from hearthrisk.policy import SEED, UNKNOWN, VALIDATION_FRACTION
from hearthrisk.session import run_concurrently
from hearthrisk.sources import sinks
from hearthrisk.sources.bundles import ENCODED_SUFFIX, load_bundle
from hearthrisk.sources.loan_files import read_applications
from hearthrisk.sources.schemas import create_local_df
from hearthrisk.sources.storage import (
    checkpoint,
    read_json,
    new_scratch_path,
    write_document,
)
from hearthrisk.sources.tables import APPLICATIONS, LOANS, MODEL_BUNDLES, TEXT_FIELDS


def load_labelled_loans(spark: SparkSession, loans_path: str) -> DataFrame:
    """Load the loans that have a valid default label."""
    return LOANS.read(spark, loans_path).filter(is_labelled())


def run_split(
    spark: SparkSession,
    loans_path: str,
    output_path: str,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the labelled loans as ``train`` and ``validation`` sets, stratified by default label."""
    loans = splitting.with_split(
        load_labelled_loans(spark, loans_path), "loan_id", share=share, seed=seed
    )
    train, validation = run_concurrently(
        spark,
        [
            lambda name=name: sinks.write_table(
                loans.filter(F.col("split") == name), output_path, name
            )
            for name in (splitting.TRAIN, splitting.VALIDATION)
        ],
    )
    return train.union(validation)


def run_encoder_fit(
    spark: SparkSession, loans_path: str, output_path: str
) -> DataFrame:
    """Fit label encoders on the categorical columns and write the mappings to the ``classes`` table."""
    loans = load_labelled_loans(spark, loans_path).fillna(UNKNOWN, list(TEXT_FIELDS))
    return sinks.write_table(
        encoding.fit_classes(loans, TEXT_FIELDS), output_path, "classes"
    )


def run_scaler_fit(spark: SparkSession, loans_path: str, output_path: str) -> Scaler:
    """Compute each numeric feature's mean and standard deviation and save them to ``scaler.json``."""
    scaler = fit_scaler(
        with_features(load_labelled_loans(spark, loans_path)), NUMERIC_FEATURES
    )
    write_document(spark, f"{output_path}/scaler.json", scaler)
    return scaler


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's derived features (ratios, ages, combined credit score) and a zero-denominator flag."""
    feature_cols = (expr.alias(name) for name, expr in derived_features().items())
    return LOANS.load(spark, data_dir).select(
        "loan_id", *feature_cols, has_zero_denominator().alias("zero_denominator")
    )


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return present and missing counts and the exact imputation median per numeric feature of the labelled loans."""
    features = with_features(load_labelled_loans(spark, LOANS.path(data_dir))).select(
        *NUMERIC_FEATURES
    )
    counts = compute_column_moments(features).select(
        F.col("column_name").alias("feature"), "n_present", "n_missing"
    )
    medians = create_local_df(
        spark,
        list(compute_medians(features, NUMERIC_FEATURES).items()),
        "feature string, median double",
    )
    return counts.join(medians, "feature")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 model inputs (imputed and encoded, but not scaled) and the label for each labelled loan."""
    loans = load_labelled_loans(spark, LOANS.path(data_dir)).fillna(
        UNKNOWN, list(TEXT_FIELDS)
    )
    imputed, classes = run_concurrently(
        spark,
        [
            lambda: with_imputed_features(loans),
            lambda: checkpoint(encoding.fit_classes(loans, TEXT_FIELDS)),
        ],
    )
    encoded = encoding.encode(imputed, TEXT_FIELDS, classes)
    encoded_cols = (F.col(name).alias(name + ENCODED_SUFFIX) for name in TEXT_FIELDS)
    return encoded.select("loan_id", *NUMERIC_FEATURES, *encoded_cols, LABEL)


def inference_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare applications for inference using per-batch medians and the saved model's encoders and column order."""
    bundle = load_bundle(spark, MODEL_BUNDLES.path(data_dir))
    imputed = with_imputed_features(
        read_applications(spark, APPLICATIONS.path(data_dir)).accepted, "batch_id"
    )
    inputs = input_columns(imputed, bundle.inputs)
    return imputed.select(
        "application_id", *(expr.alias(name) for name, expr in inputs.items())
    )


def label_encode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit label encoders on the labelled loans and return each categorical column's classes, codes and counts."""
    return run_encoder_fit(
        spark, LOANS.path(data_dir), new_scratch_path(spark, "encoders")
    )


def label_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the saved encoders map each categorical value in the applications, including unseen values."""
    bundle = load_bundle(spark, MODEL_BUNDLES.path(data_dir))
    return encoding.build_encoding_report(
        APPLICATIONS.load(spark, data_dir), bundle.encoders
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the applications' numeric features with a scaler fitted on the labelled loans, preserving nulls."""
    scratch_path = new_scratch_path(spark, "scaler")
    run_scaler_fit(spark, LOANS.path(data_dir), scratch_path)
    scaled = scaled_columns(read_json(spark, f"{scratch_path}/scaler.json"))
    return (
        with_features(APPLICATIONS.load(spark, data_dir))
        .withColumns(scaled)
        .select("application_id", *scaled)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled loan to the train or validation split, holding out 20% of each class."""
    return run_split(
        spark, LOANS.path(data_dir), new_scratch_path(spark, "split")
    ).select("loan_id", LABEL, "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled loan's balanced class weight, so defaults and non-defaults contribute equally to training."""
    loans = load_labelled_loans(spark, LOANS.path(data_dir)).select("loan_id", LABEL)
    return loans.withColumns(
        splitting.balanced_weight_columns(splitting.class_sizes(loans))
    )


def quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan to a loan amount quintile."""
    loans = LOANS.load(spark, data_dir)
    quintile = quantile_bin(loans, "loan_amount")
    return loans.select(
        "loan_id",
        finite_or_null("loan_amount").alias("loan_amount"),
        quintile.alias("quintile"),
    )
