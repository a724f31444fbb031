"""Input tables and their declared schemas. Readers never infer types from the data."""

from dataclasses import dataclass, replace
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hearthrisk.sources import storage
from hearthrisk.sources.keyed_table import KeyedTable
from hearthrisk.sources.schemas import (
    BIGINT,
    CSV_OPTIONS,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    struct_of,
)

# Maximum bytes per micro-batch, so that a failure while processing a backlog does not lose all progress.
INCREMENT_BYTES = 256 << 30

# Fail the job if a header or value does not match the schema.
_STRICT_CSV = {**CSV_OPTIONS, "enforceSchema": False, "mode": "FAILFAST"}


@dataclass(frozen=True)
class Table:
    """An input table, defined by its schema and its name in the standard data directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet, CSV or a keyed table.

        Columns are resolved by name: missing columns are null and undeclared columns are dropped.
        """
        if KeyedTable.is_at(spark, path):
            return KeyedTable.open(spark, path).read().to(self.schema)
        if file_format(spark, path) == "parquet":
            return spark.read.schema(self.schema).parquet(path)
        # Many exporters write integer columns that contain nulls as floats, such as 1985.0.
        source_schema = self.stored_schema(spark, path)
        read_schema = struct_of(
            **{
                field.name: DOUBLE if field.dataType == INT else field.dataType
                for field in source_schema
            }
        )
        int_columns = {
            field.name: _require_integer(field.name)
            for field in source_schema
            if field.dataType == INT
        }
        return (
            spark.read.schema(read_schema)
            .options(**_STRICT_CSV)
            .csv(path)
            .withColumns(int_columns)
            .to(self.schema)
        )

    def read_with(
        self, spark: SparkSession, path: str, *required_columns: str
    ) -> DataFrame:
        """Like ``read``, but raise ``ValueError`` if a required column is missing."""
        stored_columns = self.stored_schema(spark, path).names
        if missing_columns := [
            name for name in required_columns if name not in stored_columns
        ]:
            raise ValueError(
                f"{path} is not a table of {self.name}: it has no column {', '.join(missing_columns)}"
            )
        return self.read(spark, path)

    def read_as_stored(self, spark: SparkSession, path: str) -> DataFrame:
        """Read with the stored schema, for jobs that process columns by type rather than by name."""
        return replace(self, schema=self.stored_schema(spark, path)).read(spark, path)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over a directory of incoming files or a single file."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": INCREMENT_BYTES}
        )
        reader = (
            spark.readStream.schema(self.schema).format("parquet").options(**rate_limit)
        )
        if file_format(spark, path) == "csv":
            reader = reader.format("csv").options(**_STRICT_CSV)
        return reader.load(storage.as_stream_source(spark, path))

    def stored_schema(self, spark: SparkSession, path: str) -> StructType:
        """Return the stored data's schema. CSV is untyped, so columns use their declared type or default to string."""
        if KeyedTable.is_at(spark, path):
            return KeyedTable.open(spark, path).schema
        if file_format(spark, path) == "parquet":
            return spark.read.parquet(path).schema
        header = spark.read.options(**CSV_OPTIONS).csv(path).schema
        return StructType(
            [
                self.schema[field.name] if field.name in self.schema.names else field
                for field in header
            ]
        )

    def schema_faults(self, spark: SparkSession, path: str) -> list[str]:
        """Return an error message for each declared column that is missing or stored with a different type."""
        actual_types = {
            field.name: field.dataType.simpleString()
            for field in self.stored_schema(spark, path)
        }
        return [
            f"{field.name}: expected {field.dataType.simpleString()}, found {actual_types.get(field.name, 'no such column')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]


def file_format(spark: SparkSession, path: str) -> str:
    """Detect ``csv`` or ``parquet`` from the extension, falling back to the directory's contents.

    Raise ``ValueError`` if the extension indicates another format.
    """
    suffix = PurePosixPath(path).suffix.lower().lstrip(".")
    if suffix in ("csv", "parquet"):
        return suffix
    if suffix.isalpha():
        raise ValueError(f"{path} is neither CSV nor Parquet")
    return "csv" if storage.holds(spark, path, "*.csv") else "parquet"


def _require_integer(name: str) -> Column:
    error_message = F.format_string(f"{name} must be a whole number, not %s", name)
    return F.when(F.col(name) % 1 != 0, F.raise_error(error_message)).otherwise(
        F.col(name)
    )


TEXT_FIELDS = (
    "loan_purpose",
    "property_type",
    "occupancy_type",
    "employment_type",
    "state",
    "loan_type",
)

# The 22 loan fields, in the column order of the incoming CSV files.
LOAN_FIELDS = {
    "loan_id": TEXT,
    "loan_amount": DOUBLE,
    "property_value": DOUBLE,
    "monthly_income": DOUBLE,
    "monthly_debt": DOUBLE,
    "credit_score": DOUBLE,
    "loan_term": DOUBLE,
    "interest_rate": DOUBLE,
    "down_payment": DOUBLE,
    "credit_used": DOUBLE,
    "credit_limit": DOUBLE,
    "monthly_payment": DOUBLE,
    "birth_year": INT,
    "year_built": INT,
    "primary_credit_score": DOUBLE,
    "secondary_credit_score": DOUBLE,
    **dict.fromkeys(TEXT_FIELDS, TEXT),
}
NUMBER_FIELDS = tuple(
    name for name, data_type in LOAN_FIELDS.items() if data_type != TEXT
)

# The labelled loan book, one row per loan.
LOANS = Table(
    "loans", struct_of(**LOAN_FIELDS, default_flag=INT, application_ts=TIMESTAMP)
)

# Unlabelled loans to be scored; batch_id identifies the source file.
APPLICATIONS = Table(
    "applications",
    struct_of(
        application_id=BIGINT, batch_id=TEXT, received_ts=TIMESTAMP, **LOAN_FIELDS
    ),
)

# Raw CSV files of new and updated loans, one row per line.
CSV_LINES = Table(
    "loan_csv_lines",
    struct_of(
        line_id=BIGINT, file_name=TEXT, landed_ts=TIMESTAMP, line_no=INT, line=TEXT
    ),
)

# A second labelled source with its own schema.
CREDIT_EXTRACT = Table(
    "credit_extract",
    struct_of(
        record_id=BIGINT,
        total_debt=DOUBLE,
        income=DOUBLE,
        loan_amount=DOUBLE,
        property_value=DOUBLE,
        credit_card_balance=DOUBLE,
        credit_limit=DOUBLE,
        monthly_payment=DOUBLE,
        credit_score=DOUBLE,
        employment_length=DOUBLE,
        housing=TEXT,
        loan_purpose=TEXT,
        state=TEXT,
        defaulted=INT,
    ),
)

# Log tables. Rows may arrive late or more than once; rows with the same ID are exact duplicates.
PREDICTIONS = Table(
    "predictions",
    struct_of(
        prediction_id=BIGINT,
        run_id=TEXT,
        loan_id=TEXT,
        variant=TEXT,
        default_probability=DOUBLE,
        prediction_timestamp=TIMESTAMP,
    ),
)
OUTCOMES = Table(
    "outcomes",
    struct_of(outcome_id=BIGINT, loan_id=TEXT, default_flag=INT, reported_ts=TIMESTAMP),
)
REQUESTS = Table(
    "requests",
    struct_of(
        request_id=BIGINT,
        received_ts=TIMESTAMP,
        content_type=TEXT,
        accept_type=TEXT,
        body=TEXT,
    ),
)
INVOCATIONS = Table(
    "invocations",
    struct_of(
        invocation_id=BIGINT,
        invoked_ts=TIMESTAMP,
        logged_ts=TIMESTAMP,
        variant=TEXT,
        record_count=INT,
        latency_ms=DOUBLE,
        status_code=INT,
    ),
)
RELEASE_EVENTS = Table(
    "ci_events", struct_of(event_id=BIGINT, event_ts=TIMESTAMP, payload=TEXT)
)
RELEASE_METRICS = Table(
    "ci_metrics",
    struct_of(
        point_id=BIGINT,
        metric_ts=TIMESTAMP,
        metric_name=TEXT,
        resource=TEXT,
        metric_value=DOUBLE,
    ),
)
BUILD_LOGS = Table(
    "ci_logs", struct_of(log_id=BIGINT, log_ts=TIMESTAMP, log_group=TEXT, message=TEXT)
)

# Saved models, one per row. Each tree is stored as parallel arrays indexed by node.
TREE = struct_of(
    feature=ArrayType(INT),
    threshold=ArrayType(DOUBLE),
    left_child=ArrayType(INT),
    right_child=ArrayType(INT),
    node_value=ArrayType(DOUBLE),
)
MODEL_BUNDLES = Table(
    "model_bundles",
    struct_of(
        model_name=TEXT,
        features=ArrayType(
            struct_of(name=TEXT, mean=DOUBLE, scale=DOUBLE, classes=ArrayType(TEXT))
        ),
        trees=ArrayType(TREE),
    ),
)
