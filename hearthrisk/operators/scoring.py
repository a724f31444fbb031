"""Model scoring: prepare the inputs in the JVM, then evaluate the saved model's trees on Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthrisk.functions.features import (
    FEATURE_SOURCES,
    NUMERIC_FEATURES,
    is_missing_source_fields,
    numeric_features,
)
from hearthrisk.functions.risk import SCORE, decision_columns
from hearthrisk.functions.times import now_literal
from hearthrisk.operators import tree_arrays
from hearthrisk.operators.encoding import encode_label
from hearthrisk.operators.imputation import fill_with_group_medians
from hearthrisk.policy import AGE_REFERENCE_YEAR
from hearthrisk.sources.bundles import (
    RANDOM_FOREST,
    ModelBundle,
    ModelInput,
    check_node_count,
    node_table,
)
from hearthrisk.sources.loan_files import MISSING_FIELDS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(tree_arrays)

# Concurrent jobs pack models under this lock, so the driver holds one packed model at a time.
_PACKING_LOCK = Lock()
_TREES_PER_CHUNK = 6


def with_features(
    loans_df: DataFrame, reference_year: int = AGE_REFERENCE_YEAR
) -> DataFrame:
    """Add the numeric features whose source columns are present, leaving missing values null."""
    available_columns = set(loans_df.columns)
    features = numeric_features(reference_year)
    return loans_df.withColumns(
        {
            name: features[name]
            for name in features
            if available_columns.issuperset(FEATURE_SOURCES[name])
        }
    )


def with_imputed_features(
    loans_df: DataFrame,
    group_key: str | None = None,
    reference_year: int = AGE_REFERENCE_YEAR,
) -> DataFrame:
    """Add the numeric features, imputing nulls with the group median, or the global median if no key is given."""
    features_df = with_features(loans_df, reference_year)
    available_columns = set(features_df.columns)
    return fill_with_group_medians(
        features_df,
        [name for name in NUMERIC_FEATURES if name in available_columns],
        group_key,
    )


def with_request_features(loans_df: DataFrame) -> DataFrame:
    """Like ``with_imputed_features``, but for unpacked requests, each of which fits in a window partition."""
    request_window = Window.partitionBy("request_id")
    return with_features(loans_df).withColumns(
        {
            name: F.coalesce(name, F.median(name).over(request_window))
            for name in NUMERIC_FEATURES
        }
    )


def input_columns(df: DataFrame, inputs: Sequence[ModelInput]) -> dict[str, Column]:
    """Return the unscaled input columns in the order the model expects.

    Remaining numeric nulls are imputed with the model's mean. An input is 0 if ``df`` has no column for
    it, or if ``MISSING_FIELDS`` shows that the row's source file had none.
    """
    available_columns = set(df.columns)

    def prepare_input(feature: ModelInput) -> Column:
        zero = F.lit(0 if feature.classes else 0.0)
        raw_value = F.col(feature.column)
        if feature.column not in available_columns:
            return zero
        prepared = (
            encode_label(raw_value, feature.classes)
            if feature.classes
            else F.coalesce(raw_value, F.lit(feature.mean))
        )
        if MISSING_FIELDS in available_columns:
            return F.when(
                is_missing_source_fields(feature.column, MISSING_FIELDS), zero
            ).otherwise(prepared)
        return prepared

    return {feature.name: prepare_input(feature) for feature in inputs}


def scaled_inputs(df: DataFrame, inputs: Sequence[ModelInput]) -> Column:
    """Return the model's standardized feature vector as an array of doubles."""
    columns = input_columns(df, inputs)
    return F.array(
        *((columns[feature.name] - feature.mean) / feature.scale for feature in inputs)
    )


def probability(
    df: DataFrame, bundle: ModelBundle, inputs: Column | None = None
) -> Column:
    """Return the predicted probability of default from the features in ``df`` or from already scaled ``inputs``."""
    trees_broadcast = _broadcast_trees(df.sparkSession.sparkContext, bundle)
    leaf_sum_udf = _matrix_udf(
        lambda matrix: tree_arrays.cumulative_leaf_sums(trees_broadcast.value, matrix)[
            :, -1
        ],
        "double",
    )
    return _as_probability(
        leaf_sum_udf(scaled_inputs(df, bundle.inputs) if inputs is None else inputs),
        bundle,
    )


def score_without_broadcast(
    df: DataFrame, bundle: ModelBundle, passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Return ``passthrough_columns`` and the ``probability`` for a single-use model that is not worth broadcasting.

    The trees of a newly trained model are never collected to the driver. Executors pack them, and a shuffle sends
    each partition a copy, followed by the rows it has to score.
    """
    if (nodes_df := node_table(bundle)) is None:
        return df.select(*passthrough_columns, probability(df, bundle).alias(SCORE))
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    inputs_df = df.select(
        *passthrough_columns, scaled_inputs(df, bundle.inputs).alias("_inputs")
    )
    passthrough_names = inputs_df.columns[:-1]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_chunks = []
        for batch in batches:
            n_chunks = len(batch) - batch["_packed"].null_count
            tree_chunks += [
                pickle.loads(chunk.as_py()) for chunk in batch["_packed"][:n_chunks]
            ]
            if len(input_batch := batch[n_chunks:]):
                matrix = (
                    input_batch["_inputs"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(input_batch), -1)
                )
                leaf_sums = None
                for chunk in tree_chunks:
                    leaf_sums = tree_arrays.cumulative_leaf_sums(
                        chunk, matrix, leaf_sums
                    )[:, -1]
                yield input_batch.select(passthrough_names).append_column(
                    SCORE, pa.array(leaf_sums)
                )

    replicated_trees_df = _pack_tree_chunks(nodes_df, n_partitions).withColumn(
        "_task", F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
    )
    keyed_inputs_df = inputs_df.withColumn(
        "_task", F.pmod(F.hash("*"), F.lit(n_partitions))
    )
    partitioned_df = replicated_trees_df.unionByName(
        keyed_inputs_df, allowMissingColumns=True
    ).repartitionById(n_partitions, "_task")
    schema = partitioned_df.select(
        *passthrough_names, F.lit(None).cast("double").alias(SCORE)
    ).schema
    leaf_sums_df = partitioned_df.sortWithinPartitions(
        F.asc_nulls_last("_piece")
    ).mapInArrow(score_partition, schema)
    return leaf_sums_df.withColumn(SCORE, _as_probability(F.col(SCORE), bundle))


def staged_margins(df: DataFrame, bundle: ModelBundle) -> Column:
    """Return a boosted model's log-odds after each boosting iteration."""
    trees_broadcast = _broadcast_trees(df.sparkSession.sparkContext, bundle)
    margins_udf = _matrix_udf(
        lambda matrix: tree_arrays.cumulative_leaf_sums(trees_broadcast.value, matrix),
        "array<double>",
    )
    return margins_udf(scaled_inputs(df, bundle.inputs))


def with_predictions(features_df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add the predicted probability, the decision columns and the prediction timestamp."""
    scored_df = features_df.withColumn(SCORE, probability(features_df, bundle))
    return scored_df.withColumns(
        {**decision_columns(), "prediction_timestamp": now_literal()}
    )


def with_explanations(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add the ``margin``, an average loan's ``base_margin``, and Shapley ``contributions`` that sum to the difference.

    The margin is the log-odds for a boosted model and the probability for a random forest. The cost per row
    grows with the number of leaves, so this is much cheaper for boosted trees than for a deep forest.
    """
    tree_weight = 1 / len(bundle.trees) if bundle.name == RANDOM_FOREST else 1.0
    trees_broadcast = _broadcast_trees(df.sparkSession.sparkContext, bundle)
    baseline_inputs = np.zeros((1, len(bundle.inputs)))
    base_margin = tree_weight * float(
        tree_arrays.cumulative_leaf_sums(trees_broadcast.value, baseline_inputs)[0, -1]
    )

    def compute_margin_and_contributions(matrix: np.ndarray) -> np.ndarray:
        margin = tree_arrays.cumulative_leaf_sums(trees_broadcast.value, matrix)[:, -1]
        return tree_weight * np.column_stack(
            [margin, tree_arrays.compute_shapley_values(trees_broadcast.value, matrix)]
        )

    explain_udf = _matrix_udf(compute_margin_and_contributions, "array<double>")
    contributions = F.slice("_explained", 2, len(bundle.inputs))
    top_position = F.array_position(contributions, F.array_max(contributions)).cast(
        "int"
    )
    return (
        df.withColumn("_explained", explain_udf(scaled_inputs(df, bundle.inputs)))
        .withColumns(
            {
                "margin": F.get("_explained", 0),
                "base_margin": F.lit(base_margin),
                "contributions": contributions,
                "top_feature": F.element_at(
                    F.lit([feature.name for feature in bundle.inputs]), top_position
                ),
            }
        )
        .drop("_explained")
    )


def summarize_contributions(
    explanations_df: DataFrame,
    bundle: ModelBundle,
    agg_func: Callable[[Column], Column],
) -> dict[str, float | None]:
    """Aggregate each feature's contributions over all rows."""
    aggregates = (
        agg_func(F.get("contributions", index)).alias(feature.name)
        for index, feature in enumerate(bundle.inputs)
    )
    return explanations_df.agg(*aggregates).first().asDict()


def build_explainability_report(
    explanations_df: DataFrame, bundle: ModelBundle
) -> dict:
    """Report each feature's mean absolute contribution, in descending order."""
    importances = summarize_contributions(
        explanations_df, bundle, lambda contribution: F.avg(F.abs(contribution))
    )
    ranked = sorted(importances.items(), key=lambda item: -(item[1] or 0))
    return {"model_name": bundle.name, "mean_absolute_contribution": dict(ranked)}


def _as_probability(leaf_sum: Column, bundle: ModelBundle) -> Column:
    return (
        leaf_sum / len(bundle.trees)
        if bundle.name == RANDOM_FOREST
        else 1 / (1 + F.exp(-leaf_sum))
    )


def _pack_tree_chunks(nodes_df: DataFrame, n_partitions: int) -> DataFrame:
    """Return one row per chunk of consecutive trees: its index (``_piece``) and pickled arrays (``_packed``)."""

    def pack_chunk(chunk: pa.Table) -> pa.Table:
        sorted_nodes = chunk.sort_by([("tree", "ascending"), ("id", "ascending")])
        roots = np.flatnonzero(sorted_nodes["id"].to_numpy() == 0)
        trees = zip(
            *(np.split(column.to_numpy(), roots[1:]) for column in sorted_nodes.columns)
        )
        packed = tree_arrays.pack_trees(
            dict(zip(sorted_nodes.column_names, arrays)) for arrays in trees
        )
        return pa.table(
            {"_piece": chunk["_piece"][:1], "_packed": [pickle.dumps(packed)]}
        )

    chunks_df = nodes_df.withColumn(
        "_piece", (F.col("tree") / _TREES_PER_CHUNK).cast("int")
    ).repartitionById(n_partitions, "_piece")
    return chunks_df.groupBy("_piece").applyInArrow(
        pack_chunk, "_piece int, _packed binary"
    )


@lru_cache(maxsize=4)
def _broadcast_trees(context: SparkContext, bundle: ModelBundle) -> Broadcast:
    """Broadcast a model's packed trees, caching the broadcast for reuse across micro-batches."""

    def iter_trees_with_size_check() -> Iterator[tree_arrays.Tree]:
        n_nodes = 0
        for tree in bundle.trees:
            check_node_count(n_nodes := n_nodes + len(tree["feature"]))
            yield tree

    with _PACKING_LOCK:
        return context.broadcast(tree_arrays.pack_trees(iter_trees_with_size_check()))


def _matrix_udf(
    matrix_func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a matrix function as an Arrow UDF over a column of equal-length arrays. Null arrays map to null."""

    def process_batch(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(
                len(batch),
                pa.float64() if return_type == "double" else pa.list_(pa.float64()),
            )
        result = matrix_func(batch.flatten().to_numpy().reshape(is_valid.sum(), -1))
        values = pa.array(result.ravel())
        if result.ndim == 2:
            values = pa.ListArray.from_arrays(
                np.arange(0, result.size + 1, result.shape[1]), values
            )
        return (
            values
            if is_valid.all()
            else values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
        )

    return F.arrow_udf(process_batch, return_type)
