"""Label encoding: a string's code is its index among the column's classes, sorted by code point."""

import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.operators.columns import value_counts
from hearthrisk.operators.joins import find_hot_keys, salted_join
from hearthrisk.operators.running import with_running_totals
from hearthrisk.policy import UNKNOWN

# Class tables larger than this are joined rather than collected to the driver.
MAX_LISTED_CLASSES = 500
# A model's classes are sent to every executor, so their number is capped.
MAX_MODEL_CLASSES = 1_000_000

_CLASSES_PER_MAP = 16


def count_classes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each non-null ``class_value`` per ``column_name``."""
    return value_counts(df, columns).dropna().withColumnRenamed("value", "class_value")


def fit_classes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the output of ``count_classes`` with a ``code`` assigned to each class."""
    counts_df = count_classes(df, columns).withColumn("classes", F.lit(1))
    ranked_df = with_running_totals(
        counts_df, ["column_name"], ["class_value"], ["classes"]
    )
    return ranked_df.select(
        "column_name",
        "class_value",
        (F.col("running_classes") - 1).cast("int").alias("code"),
        "n",
    )


def load_classes(spark: SparkSession, path: str) -> DataFrame:
    """Read saved ``fit_classes`` output from Parquet."""
    return spark.read.schema(
        "column_name string, class_value string, code int, n bigint"
    ).parquet(path)


def encode(df: DataFrame, columns: Sequence[str], classes: DataFrame) -> DataFrame:
    """Label-encode columns using a ``fit_classes`` table of any size. Unseen values become null."""
    classes_by_column = _collect_sorted_classes(classes, columns, MAX_LISTED_CLASSES)
    if classes_by_column is not None:
        return df.withColumns(
            {
                name: _class_index(F.col(name), classes_by_column[name])
                for name in columns
            }
        )
    encoded_df = df
    for name in columns:
        codes_df = (
            classes.filter(F.col("column_name") == name)
            .select("class_value", "code")
            .toDF(name, "_code")
        )
        joined_df = salted_join(
            encoded_df, codes_df, name, find_hot_keys(df, name), how="left"
        )
        encoded_df = joined_df.withColumn(name, F.col("_code")).drop("_code")
    return encoded_df.select(*df.columns)


def collect_model_classes(
    classes: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    """Collect each column's classes, ordered by code, for storage in a model."""
    classes_by_column = _collect_sorted_classes(classes, columns, MAX_MODEL_CLASSES)
    if classes_by_column is None:
        raise ValueError(
            f"{list(columns)} hold over {MAX_MODEL_CLASSES:,} values: one is not a category"
        )
    return classes_by_column


def encode_label(text: Column, classes: Sequence[str]) -> Column:
    """Return the code for ``text``. Null and unseen values get the code of ``Unknown``, or 0 if it is not a class."""
    return F.coalesce(_class_index(text, classes), F.lit(_fallback_code(classes)))


def known_or_unknown(column: str, classes: Sequence[str]) -> Column:
    """Replace values that are not in ``classes`` with ``Unknown``."""
    return F.when(
        _class_index(F.col(column), classes).isNotNull(), F.col(column)
    ).otherwise(UNKNOWN)


def build_encoding_report(
    df: DataFrame, encoders: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report whether each distinct value was ``seen`` by the saved encoders, and the class it maps to."""
    value = F.col("value")

    def build_encoding_struct(classes: Sequence[str]) -> Column:
        is_seen = _class_index(value, classes).isNotNull()
        assigned_class = F.when(is_seen, value).otherwise(
            classes[_fallback_code(classes)]
        )
        return F.struct(
            is_seen.alias("seen"),
            assigned_class.alias("class_value"),
            encode_label(value, classes).alias("code"),
        )

    encoding_exprs = [
        F.when(F.col("column_name") == name, build_encoding_struct(classes))
        for name, classes in encoders.items()
    ]
    counts_df = value_counts(df.fillna(UNKNOWN, list(encoders)), list(encoders))
    encoded_df = counts_df.withColumn("treatment", F.coalesce(*encoding_exprs))
    return encoded_df.select(
        "column_name", value.alias("input_value"), "n", "treatment.*"
    )


def _collect_sorted_classes(
    classes: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, tuple[str, ...]] | None:
    """Collect each column's sorted classes, or return None if the total exceeds ``limit``."""
    class_rows = classes.select("column_name", "class_value").limit(limit + 1).collect()
    if len(class_rows) > limit:
        return None
    return {
        name: tuple(sorted(value for column, value in class_rows if column == name))
        for name in columns
    }


def _fallback_code(classes: Sequence[str]) -> int:
    return classes.index(UNKNOWN) if UNKNOWN in classes else 0


def _class_index(text: Column, classes: Sequence[str]) -> Column:
    """Return the index of ``text`` in ``classes``, or null if it is absent.

    A lookup in a map literal is a linear scan, so the classes are bucketed into small maps by CRC-32.
    Catalyst constant-folds the single JSON literal, which is cheaper than two expressions per class.
    """
    buckets: list[dict] = [{} for _ in range(len(classes) // _CLASSES_PER_MAP + 1)]
    for code, value in enumerate(classes):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = code
    bucket_index = (F.crc32(text.cast("binary")) % len(buckets)).cast("int")
    return F.try_element_at(
        F.get(
            F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>"),
            bucket_index,
        ),
        text,
    )
