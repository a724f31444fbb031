"""Request parsing and response serialization for the scoring endpoint.

Each window partition and collected list covers one request, so its size is bounded by the endpoint's payload limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hearthrisk.functions.csv_text import parse_record, split_fields
from hearthrisk.functions.json_text import parse_json
from hearthrisk.functions.numbers import finite_or_null
from hearthrisk.functions.risk import SCORE
from hearthrisk.functions.times import to_iso_string
from hearthrisk.sources.schemas import CSV_OPTIONS, DOUBLE, struct_of
from hearthrisk.sources.tables import LOAN_FIELDS

JSON_TYPE = "application/json"
CSV_TYPE = "text/csv"
RESPONSE_FIELDS = (
    "loan_id",
    SCORE,
    "risk_prediction",
    "risk_category",
    "confidence_score",
    "timestamp",
)

_LOAN = struct_of(**LOAN_FIELDS)


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop redelivered requests. The result is partitioned by ID, so unpacking and scoring need no extra shuffle."""
    return requests_df.dropDuplicates(["request_id"])


def unpack_requests(requests_df: DataFrame) -> DataFrame:
    """Parse requests into one typed row per loan, with its index ``pos`` in the body. Input must be deduplicated.

    An invalid request is rejected as a whole: it yields a single row with null loan fields and an ``error`` of
    ``unsupported_content_type`` or ``bad_body``. All request columns except ``body`` are passed through.
    """
    passthrough_cols = [name for name in requests_df.columns if name != "body"]
    all_parsed = F.bool_and(F.isnotnull("_loan")).over(Window.partitionBy("request_id"))
    error = F.when(~_is_supported("content_type"), "unsupported_content_type").when(
        ~all_parsed, "bad_body"
    )
    return (
        _with_loans(_explode_body(requests_df))
        .withColumn("error", error)
        .filter(F.isnull("error") | (F.col("pos") == 0))
        .withColumn("_loan", F.when(F.isnull("error"), F.col("_loan")))
        .select(*passthrough_cols, "pos", "error", "_loan.*")
    )


def get_accepted_loans(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter(F.isnull("error")).drop("error")


def get_rejected_requests(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter(F.isnotnull("error")).select(
        "request_id", "received_ts", "content_type", "error"
    )


def build_responses(scored_df: DataFrame) -> DataFrame:
    """Build one response per request from its unpacked and scored rows, serialized as its ``accept_type``."""
    status = F.coalesce(
        "error",
        F.when(_is_supported("accept_type"), "ok").otherwise("unsupported_accept_type"),
    )
    is_json = F.col("response_type") == JSON_TYPE
    is_csv = F.col("response_type") == CSV_TYPE
    prediction = F.struct(*RESPONSE_FIELDS)
    serialized = F.when(is_json, F.to_json(prediction)).when(
        is_csv, F.to_csv(prediction, CSV_OPTIONS)
    )
    responses_df = (
        scored_df.withColumns(
            {"status": status, "timestamp": to_iso_string("prediction_timestamp")}
        )
        .withColumn(
            "response_type", F.when(F.col("status") == "ok", F.col("accept_type"))
        )
        .withColumn(
            "entry",
            F.when(F.col("status") == "ok", F.struct("pos", serialized.alias("text"))),
        )
        .groupBy("request_id", "status", "response_type")
        .agg(F.sort_array(F.collect_list("entry"))["text"].alias("texts"))
    )
    json_body = F.concat(F.lit("["), F.array_join("texts", ","), F.lit("]"))
    csv_body = F.concat(
        F.lit(",".join(RESPONSE_FIELDS) + "\n"),
        F.array_join("texts", "\n"),
        F.lit("\n"),
    )
    return responses_df.select(
        "request_id",
        "status",
        "response_type",
        F.size("texts").cast("bigint").alias("n_predictions"),
        F.when(is_json, json_body).when(is_csv, csv_body).alias("body"),
    )


def _is_supported(media_type_col: str) -> Column:
    return F.isnotnull(media_type_col) & F.col(media_type_col).isin(JSON_TYPE, CSV_TYPE)


def _explode_body(requests_df: DataFrame) -> DataFrame:
    """Explode each body into one row per JSON object or CSV line, or one placeholder row if it has none.

    CSV rows include the header's field count (``_width``) and the indices of the loan fields in it (``_places``).
    """
    body = F.col("body")
    json_objects = F.when(
        body.rlike(r"\A\s*+\["), parse_json(body, ArrayType(_LOAN))
    ).otherwise(F.array(parse_json(body, _LOAN)))
    csv_lines = F.when(
        F.col("content_type") == CSV_TYPE, F.array_remove(F.split(body, r"\r?\n"), "")
    )
    df = requests_df.withColumn("_lines", csv_lines).withColumns(
        {
            "_object": F.coalesce(
                F.when(F.col("content_type") == JSON_TYPE, json_objects), F.array()
            ),
            "_header": split_fields(F.get("_lines", 0)),
            "_line": F.coalesce(
                F.slice("_lines", 2, F.array_size("_lines")), F.array()
            ),
        }
    )
    indices = F.transform(
        F.lit(list(LOAN_FIELDS)),
        lambda name: F.array_position("_header", name).cast("int") - 1,
    )
    layout_df = df.withColumns(
        {
            "_places": F.when(F.isnotnull("_header"), indices),
            "_width": F.array_size("_header"),
        }
    )
    items_df = layout_df.select(
        "*", F.posexplode_outer(F.arrays_zip("_object", "_line")).alias("pos", "_item")
    )
    return items_df.fillna({"pos": 0})


def _with_loans(items_df: DataFrame) -> DataFrame:
    """Add a ``_loan`` struct parsed from each item, or null if the item is invalid."""
    json_loan = F.col("_item._object")
    abs_values = (
        F.abs(json_loan[name])
        for name, data_type in LOAN_FIELDS.items()
        if data_type == DOUBLE
    )
    all_finite = finite_or_null(F.greatest(F.lit(0.0), *abs_values)).isNotNull()
    ordered_fields = F.transform("_places", lambda index: F.get("_written", index))
    return (
        items_df.withColumn("_written", split_fields(F.col("_item._line")))
        .withColumn(
            "_fields",
            F.when(F.array_size("_written") == F.col("_width"), ordered_fields),
        )
        .withColumn(
            "_loan",
            F.coalesce(F.when(all_finite, json_loan), parse_record("_fields", _LOAN)),
        )
    )
