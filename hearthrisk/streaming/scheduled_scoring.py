"""Scheduled incremental scoring: each run processes only the files that arrived since the previous run.

The stream's checkpoint tracks processed files. Their contents are read the same way as in one-off scoring.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.functions.numbers import zero_if_null
from hearthrisk.functions.risk import SCORE, loan_id_or_placeholder
from hearthrisk.functions.times import now_literal, utc_now
from hearthrisk.operators.run_results import summarize
from hearthrisk.operators.scoring import with_imputed_features, with_predictions
from hearthrisk.plans.scoring import (
    PREDICTION_FIELDS,
    SCORES_SCHEMA,
    score_applications,
    write_scored_batches,
)
from hearthrisk.plans.stages import new_run_id
from hearthrisk.sources import prediction_log, sinks
from hearthrisk.sources.bundles import GRADIENT_BOOSTING, ModelBundle, load_bundle
from hearthrisk.sources.loan_files import LINEAGE_COLUMNS, Loans, read_loan_files
from hearthrisk.sources.schemas import BIGINT, TEXT, create_local_df, struct_of
from hearthrisk.sources.storage import (
    as_stream_source,
    escape_glob,
    glob_paths,
    write_document,
)
from hearthrisk.streaming.runner import DEFAULT_STREAM_OPTIONS, for_each_micro_batch

FORMATS = ("csv", "parquet")
MAX_FILES_PER_TRIGGER = 10_000
# Spark's default open cost of 4 MB per file would launch a task for every few small files on every scan.
FILE_OPEN_COST_BYTES = 64 << 10
FILE_SCORES_SCHEMA = struct_of(
    file_format=TEXT, source=TEXT, row_no=BIGINT, status=TEXT, **PREDICTION_FIELDS
)


def run_scheduled_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    model_name: str = GRADIENT_BOOSTING,
    output_prefix: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Score new batches into ``runs/<prefix>``, write a status notification, and summarise all batches so far.

    A batch must be complete when a run starts, because missing values are imputed with per-batch medians. A plain
    loan file is treated as one batch. Scores are also appended to the prediction log at ``log_path``, if given.
    """

    def score_batches(paths: list[str], bundle: ModelBundle, run_path: str) -> None:
        if unsupported_paths := [
            path for path in paths if _infer_format(path) not in FORMATS
        ]:
            write_document(spark, f"{run_path}/refused_files.json", unsupported_paths)
        if len(unsupported_paths) < len(paths):
            loans = _read_loans(spark, paths)
            loans.quarantine(run_path)
            scores_df = write_scored_batches(
                score_applications(loans.accepted, bundle), run_path
            )
            if log_path:
                prediction_log.append(
                    prediction_log.from_batch_scores(scores_df, bundle.name), log_path
                )

    load_model = partial(load_bundle, spark, model_path, model_name)
    _process_new_files(
        _stream_new_files(spark, input_path),
        output_path,
        output_prefix,
        load_model,
        score_batches,
    )
    return summarize(read_all_predictions(spark, output_path), "batch_id")


def run_inbox_scoring(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    model_name: str = GRADIENT_BOOSTING,
    output_prefix: str | None = None,
) -> DataFrame:
    """Score each new CSV or Parquet file in a directory as one group, and return the results for all files so far.

    Writes ``predictions``, ``quarantine`` (malformed lines), ``summaries`` and ``notices`` under ``runs/<prefix>``.
    The notices record each file's status: COMPLETED, FAILED (unreadable) or REFUSED (unsupported format).
    A failed or refused file does not block the others.
    """
    files_df = _stream_new_files(
        spark, input_path, maxFilesPerTrigger=MAX_FILES_PER_TRIGGER
    )
    load_model = partial(load_bundle, spark, model_path, model_name)
    with _tune_for_small_files(spark):
        _process_new_files(
            files_df,
            output_path,
            output_prefix,
            load_model,
            partial(_score_files, spark),
        )
    return sinks.read_complete(
        spark, f"{output_path}/runs/*/increment=*/predictions", FILE_SCORES_SCHEMA
    )


def read_all_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the predictions from all runs, with one row per application."""
    return sinks.read_complete(
        spark, f"{output_path}/runs/*/increment=*/scores", SCORES_SCHEMA
    )


@contextmanager
def _tune_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily scale listing tasks by core count and scan tasks by data size, unless already configured."""
    settings = {
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _stream_new_files(
    spark: SparkSession, input_path: str, **options: int
) -> DataFrame:
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        reader.format("binaryFile")
        .options(**options)
        .load(as_stream_source(spark, input_path))
        .select("path")
    )


def _process_new_files(
    files_df: DataFrame,
    output_path: str,
    output_prefix: str | None,
    load_model: Callable[[], ModelBundle],
    score: Callable[[list[str], ModelBundle, str], None],
) -> None:
    """Call ``score`` with the new paths, the model and an output directory, then write a run status notification."""
    spark = files_df.sparkSession
    prefix = output_prefix or new_run_id("scheduled")
    notification = {"run": prefix, "status": "FAILED", "result_paths": []}

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        # Reuse an interrupted run's directory for a replayed micro-batch, so no file appears in two runs.
        existing_paths = glob_paths(
            spark, f"{output_path}/runs/*/increment={micro_batch_id}"
        )
        run_path = (
            existing_paths[0]
            if existing_paths
            else f"{output_path}/runs/{prefix}/increment={micro_batch_id}"
        )
        notification["result_paths"].append(run_path)
        # Deduplicate paths: if a file name has a bracket or asterisk, Spark lists the micro-batch's other files twice.
        score(sorted({path for (path,) in batch_df.collect()}), bundle, run_path)

    try:
        bundle = load_model()
        for_each_micro_batch(
            files_df, "append", process_batch, output_path, DEFAULT_STREAM_OPTIONS
        )
        notification["status"] = "COMPLETED"
    except Exception as error:
        notification["error"] = str(error)
        raise
    finally:
        notification["time"] = utc_now().isoformat()
        write_document(
            spark, f"{output_path}/notices/{new_run_id(prefix)}.json", notification
        )


def _score_files(
    spark: SparkSession, paths: list[str], bundle: ModelBundle, run_path: str
) -> None:
    statuses = {
        path: "COMPLETED" if _infer_format(path) in FORMATS else "REFUSED"
        for path in paths
    }
    statuses |= dict.fromkeys(
        _find_unreadable_files(
            spark, [path for path in paths if _infer_format(path) == "parquet"]
        ),
        "FAILED",
    )
    if readable_paths := [path for path in paths if statuses[path] == "COMPLETED"]:
        loans = _read_loans(spark, readable_paths)
        loans.quarantine(run_path)
        results_df = sinks.write_table(
            _file_scores(loans, bundle), run_path, "predictions"
        )
        is_scored = F.col("status") == "scored"
        rejected_counts_df = results_df.groupBy("file_path").agg(
            F.count_if(~is_scored).alias("rejected_lines")
        )
        summaries_df = rejected_counts_df.join(
            summarize(results_df.filter(is_scored), "file_path"), "file_path", "left"
        )
        sinks.write(
            summaries_df.withColumn("total_loans", zero_if_null("total_loans")),
            run_path,
            "summaries",
            "json",
        )
    notifications_df = create_local_df(
        spark, list(statuses.items()), "file_path string, status string"
    ).withColumn("time", now_literal())
    sinks.write(notifications_df.coalesce(1), run_path, "notices", "json")


def _file_scores(loans: Loans, bundle: ModelBundle) -> DataFrame:
    scored_df = with_predictions(
        with_imputed_features(loans.accepted, "file_path"), bundle
    )
    results_df = scored_df.withColumn(
        "loan_id", loan_id_or_placeholder("row_no")
    ).select(*LINEAGE_COLUMNS, *PREDICTION_FIELDS)
    if loans.rejected is not None:
        results_df = results_df.unionByName(
            loans.rejected.select(*LINEAGE_COLUMNS), allowMissingColumns=True
        )
    metadata_cols = {
        "file_format": F.lower(F.substring_index("file_name", ".", -1)),
        "source": F.col("file_name"),
        "status": F.when(F.isnull(SCORE), "rejected").otherwise("scored"),
    }
    return results_df.withColumns(metadata_cols).select(
        *FILE_SCORES_SCHEMA.names, "file_path"
    )


def _find_unreadable_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Bisect ``paths`` to find files that are corrupt or have a column type mismatch. Other errors are re-raised."""
    try:
        if paths:
            _read_loans(spark, paths).accepted.write.format("noop").mode(
                "append"
            ).save()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        mid = len(paths) // 2
        return (
            _find_unreadable_files(spark, paths[:mid])
            + _find_unreadable_files(spark, paths[mid:])
            if mid
            else list(paths)
        )
    return []


def _read_loans(spark: SparkSession, paths: Sequence[str]) -> Loans:
    paths_by_format = {
        fmt: [escape_glob(path) for path in paths if _infer_format(path) == fmt]
        for fmt in FORMATS
    }
    return read_loan_files(spark, paths_by_format)


def _infer_format(path: str) -> str:
    return PurePosixPath(path).suffix.lower().lstrip(".")
