"""Jobs that score applications, raw CSV files and captured requests with a saved model."""

from collections.abc import Mapping
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import finite_or_null, zero_if_null
from hearthrisk.functions.risk import SCORE, loan_id_or_placeholder, risk_category
from hearthrisk.functions.routing import assign_variant
from hearthrisk.functions.times import now_literal
from hearthrisk.operators import run_results, scoring
from hearthrisk.plans.stages import StageLog, new_run_id
from hearthrisk.policy import (
    AGE_REFERENCE_YEAR,
    DECLINE_THRESHOLD,
    MAX_DECLINE_REASONS,
    RISK_CATEGORIES,
)
from hearthrisk.session import cached, run_concurrently
from hearthrisk.sources import prediction_log, sinks
from hearthrisk.sources.bundles import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    ModelBundle,
    load_bundle,
    load_bundles,
)
from hearthrisk.sources.csv_drops import (
    get_invalid_lines,
    get_valid_lines,
    parse_lines,
    read_lines,
)
from hearthrisk.sources.loan_files import read_applications
from hearthrisk.sources.requests import (
    build_responses,
    deduplicate_requests,
    unpack_requests,
)
from hearthrisk.sources.schemas import (
    BIGINT,
    CSV_OPTIONS,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    create_local_df,
    struct_of,
)
from hearthrisk.sources.storage import checkpoint, new_scratch_path, write_document
from hearthrisk.sources.tables import APPLICATIONS, CSV_LINES, MODEL_BUNDLES, REQUESTS

PREDICTION_FIELDS = {
    "loan_id": TEXT,
    SCORE: DOUBLE,
    "risk_prediction": INT,
    "risk_category": TEXT,
    "confidence_score": DOUBLE,
    "prediction_timestamp": TIMESTAMP,
}
SCORES_SCHEMA = struct_of(application_id=BIGINT, batch_id=TEXT, **PREDICTION_FIELDS)

# Traffic weights of the deployed variants, and the next step of the canary rollout.
TRAFFIC_WEIGHTS = {"blue": 6, "green": 3, "canary": None}
TRAFFIC_UPDATE = {"canary": 3}


def score_applications(
    applications: DataFrame, bundle: ModelBundle, age_year: int = AGE_REFERENCE_YEAR
) -> DataFrame:
    """Score applications, imputing per batch. Input rows are kept as ``original_data``, with non-finite values as null."""
    dtypes = applications.select(*APPLICATIONS.schema.names).dtypes
    fields = [
        finite_or_null(name).alias(name) if data_type == "double" else name
        for name, data_type in dtypes
    ]
    with_original = applications.withColumn("original_data", F.struct(*fields))
    scored = scoring.with_predictions(
        scoring.with_imputed_features(with_original, "batch_id", age_year), bundle
    )
    with_loan_ids = scored.withColumn(
        "loan_id", loan_id_or_placeholder("application_id")
    )
    return with_loan_ids.select(*SCORES_SCHEMA.names, "original_data")


def write_scored_batches(scored: DataFrame, run_path: str) -> DataFrame:
    """Write the output of ``score_applications`` to the run's ``scores`` Parquet table and return that table.

    Three outputs are then written from it, partitioned by batch: CSV ``predictions``, JSON ``details``
    including the original rows, and a JSON ``summary``.
    """
    scores = sinks.write_table(scored, run_path, "scores")
    summary = run_results.summarize(scores, "batch_id").withColumn(
        "processed_at", now_literal()
    )
    write_by_batch = partial(
        sinks.write_partitioned,
        scores,
        key="batch_id",
        folder="batch",
        order=["application_id"],
    )
    run_concurrently(
        scores.sparkSession,
        [
            lambda: write_by_batch(
                f"{run_path}/predictions", "csv", columns=list(PREDICTION_FIELDS)
            ),
            lambda: write_by_batch(
                f"{run_path}/details",
                "json",
                columns=[*PREDICTION_FIELDS, "original_data"],
            ),
            lambda: sinks.write_reports(
                summary, f"{run_path}/summary", key="batch_id", folder="batch"
            ),
        ],
    )
    return scores


def read_written_predictions(spark: SparkSession, run_path: str) -> DataFrame:
    """Read a run's CSV predictions, including the ``batch`` partition column."""
    reader = spark.read.schema(struct_of(**PREDICTION_FIELDS, batch=TEXT)).options(
        **CSV_OPTIONS, multiLine=True
    )
    return reader.csv(f"{run_path}/predictions")


def run_batch_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    model_name: str = GRADIENT_BOOSTING,
    run_id: str | None = None,
    age_year: int = AGE_REFERENCE_YEAR,
    log_path: str | None = None,
) -> DataFrame:
    """Score CSV or Parquet application files and write predictions, details and summaries to a run directory.

    Invalid CSV lines go to the run's ``quarantine``. Scores are appended to the prediction log if ``log_path`` is set.
    """
    loans = read_applications(spark, input_path)
    bundle = load_bundle(spark, model_path, model_name)
    run_path = f"{output_path}/{run_id or new_run_id('batch')}"
    loans.quarantine(run_path)
    scores = write_scored_batches(
        score_applications(loans.accepted, bundle, age_year), run_path
    )
    if log_path:
        prediction_log.append(
            prediction_log.from_batch_scores(scores, bundle.name), log_path
        )
    return scores.drop("original_data")


def run_batch_workflow(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    model_name: str = RANDOM_FOREST,
    run_id: str | None = None,
    limits: run_results.CheckThresholds = run_results.CheckThresholds(),
) -> DataFrame:
    """Score the batches, then run quality checks and reports on the output files, all in one run directory."""
    run_id = run_id or new_run_id("batch")
    run_path = f"{output_path}/{run_id}"
    log = StageLog(spark, run_path)

    with log.stage("score"):
        scores = run_batch_scoring(
            spark, input_path, output_path, model_path, model_name, run_id
        )

    with log.stage("check"):
        predictions = checkpoint(
            read_written_predictions(spark, run_path).select("batch", SCORE)
        )
        batches = (
            scores.select("batch_id")
            .distinct()
            .withColumn("batch", sinks.folder_name("batch_id"))
        )
        check_results = checkpoint(
            run_results.check(predictions, "batch", limits).join(batches, "batch")
        )
        documents = run_results.build_check_documents(check_results, "batch_id")
        sinks.write_reports(
            documents, f"{run_path}/checks", key="batch_id", folder="batch"
        )

    with log.stage("report"):
        metrics = checkpoint(
            run_results.report(predictions, "batch").join(check_results, "batch")
        )
        documents = run_results.build_report_documents(metrics, "batch_id")
        sinks.write_reports(
            documents, f"{run_path}/report", key="batch_id", folder="batch"
        )

    return metrics.select(
        *("batch_id", "total_loans", "high_risk_loans", "mean_probability"),
        F.col("median").alias("median_probability"),
        "estimated_defaults",
        F.array_join(
            run_results.checks_with_status("WARNING")["check_name"], ","
        ).alias("warnings"),
        "overall_status",
    )


def run_csv_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    model_name: str = RANDOM_FOREST,
    run_id: str | None = None,
) -> DataFrame:
    """Score CSV files, imputing per file, and write predictions in line order.

    Invalid lines are marked ``rejected`` and do not fail the job.
    """
    bundle = load_bundle(spark, model_path, model_name)
    run_path = f"{output_path}/{run_id or new_run_id('files')}"
    line_columns = ("line_id", "file_name", "line_no")
    with cached(parse_lines(read_lines(spark, input_path))) as parsed:
        loans = scoring.with_imputed_features(get_valid_lines(parsed), "file_name")
        scored = scoring.with_predictions(loans, bundle).select(
            *line_columns,
            F.lit("scored").alias("status"),
            loan_id_or_placeholder(F.col("line_no") - 2).alias("loan_id"),
            *(SCORE, "risk_prediction", "risk_category", "confidence_score"),
        )
        rejected = get_invalid_lines(parsed).select(
            *line_columns, F.lit("rejected").alias("status")
        )
        results = sinks.write_table(
            scored.unionByName(rejected, allowMissingColumns=True), run_path, "scores"
        )
    write_options = {
        "key": "file_name",
        "folder": "file",
        "order": ["line_no", "line_id"],
    }
    sinks.write_partitioned(
        results,
        f"{run_path}/predictions",
        "csv",
        columns=results.columns,
        **write_options,
    )
    return results


def run_explanation(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    model_name: str = GRADIENT_BOOSTING,
) -> DataFrame:
    """Write each application's feature contributions and the model's explainability report."""
    bundle = load_bundle(spark, model_path, model_name)
    applications = scoring.with_imputed_features(
        read_applications(spark, input_path).accepted, "batch_id"
    )
    columns = (
        "application_id",
        "margin",
        "base_margin",
        "contributions",
        "top_feature",
    )
    explanations = sinks.write_table(
        scoring.with_explanations(applications, bundle).select(*columns),
        output_path,
        "explanations",
    )
    write_document(
        spark,
        f"{output_path}/explainability_report.json",
        scoring.build_explainability_report(explanations, bundle),
    )
    return explanations


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's default probability and risk category from the saved gradient boosting model."""
    output_path = new_scratch_path(spark, "scoring")
    return run_batch_scoring(
        spark, APPLICATIONS.path(data_dir), output_path, MODEL_BUNDLES.path(data_dir)
    )


def score_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's key metrics, warnings and overall status using the saved random forest model."""
    output_path = new_scratch_path(spark, "scoring")
    return run_batch_workflow(
        spark, APPLICATIONS.path(data_dir), output_path, MODEL_BUNDLES.path(data_dir)
    )


def score_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw CSV lines with the saved random forest model, marking invalid lines as rejected."""
    output_path = new_scratch_path(spark, "scoring")
    return run_csv_scoring(
        spark, CSV_LINES.path(data_dir), output_path, MODEL_BUNDLES.path(data_dir)
    )


def compute_feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to each application's log-odds, relative to an average loan."""
    output_path = new_scratch_path(spark, "explanation")
    return run_explanation(
        spark, APPLICATIONS.path(data_dir), output_path, MODEL_BUNDLES.path(data_dir)
    )


def get_decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked decline reasons for each declined application: the features that increased its score most."""
    bundle = load_bundle(spark, MODEL_BUNDLES.path(data_dir))
    applications = scoring.with_imputed_features(
        APPLICATIONS.load(spark, data_dir), "batch_id"
    )
    # Explanations are far more expensive than scoring, so filter out approved applications (the majority) first.
    declined = checkpoint(
        scoring.with_predictions(applications, bundle).filter(
            F.col(SCORE) >= DECLINE_THRESHOLD
        )
    )

    def build_reason(contribution: Column, feature: Column) -> Column:
        return F.struct(
            (-contribution).alias("rank_by"),
            feature.alias("feature"),
            contribution.alias("contribution"),
        )

    ranked_reasons = F.sort_array(
        F.zip_with(
            "contributions",
            F.lit([model_input.name for model_input in bundle.inputs]),
            build_reason,
        )
    )
    top_reasons = F.posexplode(F.slice(ranked_reasons, 1, MAX_DECLINE_REASONS)).alias(
        "place", "reason"
    )
    return (
        scoring.with_explanations(declined, bundle)
        .select("application_id", "loan_id", SCORE, top_reasons)
        .filter(F.col("reason.contribution") > 0)
        .withColumn("reason_rank", F.col("place") + 1)
        .select(
            "application_id",
            "loan_id",
            SCORE,
            "reason_rank",
            "reason.feature",
            "reason.contribution",
        )
    )


def compare_shadow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk category transitions and decision changes from the random forest to the gradient boosting model."""
    models = dict(
        zip(
            ("forest", "boosted"),
            load_bundles(
                spark, MODEL_BUNDLES.path(data_dir), (RANDOM_FOREST, GRADIENT_BOOSTING)
            ),
        )
    )
    applications = scoring.with_imputed_features(
        APPLICATIONS.load(spark, data_dir), "batch_id"
    )
    scores = applications.select(
        *(
            scoring.probability(applications, bundle).alias(name)
            for name, bundle in models.items()
        )
    )
    transitions = scores.groupBy(
        *(risk_category(name).alias(f"{name}_category") for name in models)
    ).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(f"avg_{name}") for name in models),
        F.count_if(
            (F.col("forest") >= DECLINE_THRESHOLD)
            != (F.col("boosted") >= DECLINE_THRESHOLD)
        ).alias("changed"),
    )
    categories = list(product(RISK_CATEGORIES, repeat=2))
    category_pairs = create_local_df(
        spark, categories, "forest_category string, boosted_category string"
    )
    total = F.sum("n").over(
        Window.partitionBy()
    )  # Unpartitioned window over only 16 category pairs
    return category_pairs.join(transitions, category_pairs.columns, "left").select(
        *category_pairs.columns,
        zero_if_null("n").alias("n"),
        F.try_divide(zero_if_null("n"), total).alias("share"),
        "avg_forest",
        "avg_boosted",
        zero_if_null("changed").alias("n_decision_changed"),
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each captured request into typed loan records, or a rejection reason if it is invalid."""
    requests = REQUESTS.load(spark, data_dir).select(
        "request_id", "content_type", "body"
    )
    return unpack_requests(deduplicate_requests(requests)).drop("content_type")


def format_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the endpoint response for each captured request, formatted according to its accept type."""
    bundle = load_bundle(spark, MODEL_BUNDLES.path(data_dir))
    loans = unpack_requests(deduplicate_requests(REQUESTS.load(spark, data_dir)))
    scored = scoring.with_predictions(scoring.with_request_features(loans), bundle)
    return build_responses(scored.withColumn("loan_id", loan_id_or_placeholder("pos")))


def assign_variants(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float | None] = TRAFFIC_WEIGHTS,
    update: Mapping[str, float | None] = TRAFFIC_UPDATE,
) -> DataFrame:
    """Assign each application a variant before and after a traffic weight update. Routing is sticky per loan."""
    routing_key = F.coalesce(
        F.concat(F.lit("loan:"), "loan_id"),
        F.format_string("application:%d", "application_id"),
    )
    return APPLICATIONS.load(spark, data_dir).select(
        "application_id",
        "loan_id",
        assign_variant(routing_key, weights).alias("variant_before"),
        assign_variant(routing_key, {**weights, **update}).alias("variant_after"),
    )
