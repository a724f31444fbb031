"""Model bundle persistence: the trees plus the scaler, encoders and feature order they expect."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthrisk.sources import storage
from hearthrisk.sources.registry import ModelRegistry
from hearthrisk.sources.schemas import INT, struct_of
from hearthrisk.sources.tables import MODEL_BUNDLES, TREE

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
MODEL_NAMES = (RANDOM_FOREST, GRADIENT_BOOSTING)
ENCODED_SUFFIX = "_encoded"
# Model size is bounded by hyperparameters, not data volume: 200 full trees of depth 15 have 13 million nodes.
MAX_MODEL_NODES = 20_000_000
# Loading or saving nodes makes several copies of them, so larger models are processed in batches of trees.
MAX_NODES_IN_MEMORY = 500_000

_STORED_TREE = struct_of(
    tree_no=INT, **{tree_field.name: tree_field.dataType for tree_field in TREE}
)


@dataclass(frozen=True)
class ModelInput:
    """A model feature with its scaling parameters and, if categorical, its classes in label-encoding order."""

    name: str
    mean: float
    scale: float
    classes: tuple[str, ...] = ()

    @property
    def column(self) -> str:
        """The name of the feature's source column."""
        return self.name.removesuffix(ENCODED_SUFFIX) if self.classes else self.name


@dataclass(frozen=True, eq=False)
class ModelBundle:
    """A tree ensemble and its inputs. A random forest averages leaf values; boosting sums them into log-odds.

    Each tree maps the fields of ``TREE`` to arrays indexed by node. Leaf nodes have feature -1.
    Models trained by this package also store their settings, feature importances and imputation values (``fills``).
    """

    name: str
    inputs: tuple[ModelInput, ...]
    trees: Sequence[dict[str, np.ndarray]] = field(repr=False)
    settings: dict = field(default_factory=dict)
    importances: tuple[float, ...] = ()
    fills: dict = field(default_factory=dict)

    @property
    def encoders(self) -> dict[str, tuple[str, ...]]:
        return {
            feature.column: feature.classes
            for feature in self.inputs
            if feature.classes
        }


@dataclass(frozen=True, eq=False)
class _StoredTrees(Sequence):
    """A table-backed sequence of trees, loaded into driver memory in batches during iteration."""

    sizes: Sequence[int]
    fetch: Callable[[range], Iterable[dict]]
    nodes: DataFrame | None = None

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, index: int | slice):
        pos = range(len(self))[index]
        return (
            [self[i] for i in pos]
            if isinstance(pos, range)
            else next(iter(self.fetch(range(pos, pos + 1))))
        )

    def __iter__(self) -> Iterator[dict]:
        batch_starts = (
            np.flatnonzero(np.diff(np.cumsum(self.sizes) // MAX_NODES_IN_MEMORY)) + 1
        )
        for start, stop in pairwise([0, *batch_starts.tolist(), len(self)]):
            yield from self.fetch(range(start, stop))
            pa.default_memory_pool().release_unused()


class _LazyTrees(_StoredTrees):
    """The trees of a small model, loaded on first access and then cached."""

    @cached_property
    def _kept(self) -> list[dict]:
        return list(super().__iter__())

    def __getitem__(self, index: int | slice):
        return self._kept[index]

    def __iter__(self) -> Iterator[dict]:
        return iter(self._kept)


def stored_trees(
    node_counts: Sequence[int],
    fetch: Callable[[range], Iterable[dict]],
    nodes_df: DataFrame | None = None,
) -> Sequence[dict]:
    """Return a sequence of trees with the given node counts, using ``fetch`` to load them by index range.

    Only small models are cached in memory: lazily if ``nodes_df`` is given, otherwise eagerly.
    """
    check_node_count(sum(node_counts))
    if sum(node_counts) > MAX_NODES_IN_MEMORY:
        return _StoredTrees(node_counts, fetch, nodes_df)
    return (
        list(_StoredTrees(node_counts, fetch))
        if nodes_df is None
        else _LazyTrees(node_counts, fetch, nodes_df)
    )


def node_table(bundle: ModelBundle) -> DataFrame | None:
    """For a newly trained model, return one row per node with ``tree``, ``id`` and the fields of ``TREE``."""
    return bundle.trees.nodes if isinstance(bundle.trees, _StoredTrees) else None


def check_node_count(node_count: int) -> None:
    """Raise ``ValueError`` if a model is too large, before it is loaded or broadcast."""
    if node_count > MAX_MODEL_NODES:
        raise ValueError(
            f"The model has {node_count:,} nodes; every worker would have to hold them. Train a smaller one"
        )


def save_bundle(spark: SparkSession, bundle: ModelBundle, model_path: str) -> str:
    """Save a model to a new, immutable version directory under ``model_path`` and return its path.

    The ``_SUCCESS`` marker commits the save, so an interrupted save leaves the previous version active.
    """
    save_dir = f"{model_path}/save={max(_list_save_versions(spark, model_path, ''), default=0) + 1}"
    for tree_table in _tree_tables(bundle.trees):
        spark.createDataFrame(tree_table, _STORED_TREE).write.parquet(
            f"{save_dir}/trees", mode="append"
        )
    documents = {
        "feature_order": [feature.name for feature in bundle.inputs],
        "scaler": {
            feature.name: {"mean": feature.mean, "scale": feature.scale}
            for feature in bundle.inputs
        },
        "encoders": {
            feature.name: feature.classes
            for feature in bundle.inputs
            if feature.classes
        },
        "fills": bundle.fills,
        "model": {
            "model_name": bundle.name,
            "settings": bundle.settings,
            "importances": bundle.importances,
        },
    }
    for name, document in documents.items():
        storage.write_document(spark, f"{save_dir}/{name}.json", document)
    storage.write_text(spark, f"{save_dir}/_SUCCESS", "")
    return save_dir


def load_bundle(
    spark: SparkSession, model_path: str, name: str = GRADIENT_BOOSTING
) -> ModelBundle:
    """Load the latest saved version, a registry's latest approved model, or model ``name`` from a bundle table."""
    if storage.holds(spark, model_path, "save=*/_SUCCESS"):
        return _load_bundle_from_dir(
            spark,
            f"{model_path}/save={max(_list_save_versions(spark, model_path, '/_SUCCESS'))}",
        )
    if storage.holds(spark, model_path, "model.json"):
        return _load_bundle_from_dir(spark, model_path)
    registry = ModelRegistry(spark, model_path)
    if registry.exists():
        return _load_bundle_from_dir(spark, registry.approved_model_path())
    return load_bundles(spark, model_path, (name,))[0]


def load_bundles(
    spark: SparkSession, table_path: str, names: tuple[str, ...] = MODEL_NAMES
) -> list[ModelBundle]:
    """Load the named models from a bundle table with one row per model."""
    node_count = F.aggregate(
        "trees",
        F.lit(0).cast("bigint"),
        lambda acc, tree: acc + F.size(tree["feature"]),
    )
    df = MODEL_BUNDLES.read(spark, table_path).filter(F.col("model_name").isin(*names))
    table = df.withColumns(
        {
            "nodes": node_count,
            "trees": F.when(node_count <= MAX_MODEL_NODES, F.col("trees")),
        }
    ).toArrow()
    check_node_count(max(table["nodes"].to_pylist(), default=0))
    found_names = table["model_name"].to_pylist()
    if sorted(found_names) != sorted(names):
        raise ValueError(
            f"Expected the models {list(names)} in {table_path}, found {found_names}"
        )
    return [
        ModelBundle(
            name,
            tuple(
                ModelInput(**{**spec, "classes": tuple(spec["classes"])})
                for spec in table["features"][idx].as_py()
            ),
            _tree_arrays(table["trees"][idx].values),
        )
        for name, idx in zip(names, map(found_names.index, names))
    ]


def load_all_bundles(spark: SparkSession, model_path: str) -> list[ModelBundle]:
    """Load all models in a bundle table, sorted by name, or the single model that any other path resolves to."""
    is_saved = storage.holds(spark, model_path, "save=*") or storage.holds(
        spark, model_path, "model.json"
    )
    if is_saved or ModelRegistry(spark, model_path).exists():
        return [load_bundle(spark, model_path)]
    names_df = (
        MODEL_BUNDLES.read(spark, model_path)
        .filter(F.col("model_name").isin(*MODEL_NAMES))
        .select("model_name")
    )
    return load_bundles(
        spark,
        model_path,
        tuple(sorted(name for (name,) in names_df.distinct().collect())),
    )


def _list_save_versions(spark: SparkSession, model_path: str, marker: str) -> list[int]:
    paths = storage.glob_paths(spark, f"{model_path}/save=*{marker}")
    return [int(path.removesuffix(marker).rpartition("=")[2]) for path in paths]


def _load_bundle_from_dir(spark: SparkSession, model_path: str) -> ModelBundle:
    model, feature_order, scaler, encoders, fill_values = (
        storage.read_json(spark, f"{model_path}/{name}.json")
        for name in ("model", "feature_order", "scaler", "encoders", "fills")
    )
    inputs = tuple(
        ModelInput(name, **scaler[name], classes=tuple(encoders.get(name, ())))
        for name in feature_order
    )
    trees_df = spark.read.schema(_STORED_TREE).parquet(f"{model_path}/trees")

    def fetch(indices: range) -> list[dict[str, np.ndarray]]:
        table = trees_df.filter(
            F.col("tree_no").between(indices[0], indices[-1])
        ).toArrow()
        return _tree_arrays(table.sort_by("tree_no").to_struct_array())

    trees = stored_trees(
        [
            size
            for _, size in sorted(
                trees_df.select("tree_no", F.size("feature")).collect()
            )
        ],
        fetch,
    )
    return ModelBundle(
        model["model_name"],
        inputs,
        trees,
        model["settings"],
        tuple(model["importances"]),
        fill_values,
    )


def _tree_tables(trees: Sequence[dict[str, np.ndarray]]) -> Iterator[pa.Table]:
    """Yield Arrow tables with one record batch per tree, since a whole forest can be too large for one task."""
    batches, node_count = [], 0
    for tree_no, tree in enumerate(trees):
        batches.append(
            pa.RecordBatch.from_pylist([{"tree_no": tree_no, **tree}]).select(
                _STORED_TREE.names
            )
        )
        node_count += len(tree["feature"])
        if node_count >= MAX_NODES_IN_MEMORY or tree_no == len(trees) - 1:
            yield pa.Table.from_batches(batches)
            batches, node_count = [], 0


def _tree_arrays(trees: pa.StructArray) -> list[dict[str, np.ndarray]]:
    return [
        {field_name: tree[field_name].values.to_numpy() for field_name in TREE.names}
        for tree in trees
    ]
