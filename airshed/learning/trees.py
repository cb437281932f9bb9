"""Random forest and gradient-boosted tree models: fitting, prediction, node export and persistence."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from airshed.columns import FORECAST_INPUTS, PREDICTIONS, TARGETS
from airshed.features.matrices import IS_TRAIN, imputed_sql, compute_training_means
from airshed.learning.growing import Boosting, BinnedDataset, Forest, binned
from airshed.learning.histograms import (
    LEAF,
    NODE_DTYPE,
    as_arrays,
    output,
    to_bins,
    find_leaves,
)
from airshed.session import run_concurrently
from airshed.sources.files import HadoopDirectory

# Maximum number of concurrent tasks per fit. Logged with the model's parameters.
FIT_TASKS = 64
_NODE_TABLE_SCHEMA = "tree int, node int, left int, right int, place int, threshold double, cover double, value double"


@dataclass(frozen=True, eq=False)
class Ensemble:
    """An additive tree ensemble and the bin edges that its splits refer to."""

    trees: Broadcast
    edges: np.ndarray
    seed: int

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match the Spark ML API."""
        return len(self.trees.value)

    def getSeed(self) -> int:
        """Return the training seed. Named to match the Spark ML API."""
        return self.seed

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory, with one Parquet row per tree and the bin edges and seed as JSON."""
        fields = {
            name: [tree[name].copy() for tree in self.trees.value]
            for name in NODE_DTYPE.names
        }
        trees_df = spark.createDataFrame(
            pa.table({"tree": range(self.getNumTrees), **fields})
        )
        trees_df.write.parquet(os.path.join(path, "trees"))
        edges = np.where(np.isfinite(self.edges), self.edges, None).tolist()
        HadoopDirectory(spark, path).create_json(
            "bins.json", {"edges": edges, "seed": self.seed}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """Load a saved ensemble."""
        table = (
            spark.read.parquet(os.path.join(path, "trees")).toArrow().sort_by("tree")
        )
        fields = zip(*(table[name].to_numpy() for name in NODE_DTYPE.names))
        trees = [
            np.rec.fromarrays(tree_fields, NODE_DTYPE).view(NODE_DTYPE, np.ndarray)
            for tree_fields in fields
        ]
        metadata = HadoopDirectory(spark, path).read_json("bins.json")
        edges = np.array(metadata["edges"], float)
        return cls(
            spark.sparkContext.broadcast(trees),
            np.where(np.isnan(edges), np.inf, edges),
            metadata["seed"],
        )


def array_sql(
    feature_cols: Iterable[str], fill_means: Mapping[str, float] | None = None
) -> str:
    """Return a SQL expression for the feature array, imputing nulls with ``fill_means``."""
    return f"array({', '.join(imputed_sql(name, fill_means or {}) for name in feature_cols)})"


def fit_ensembles(
    train_df: DataFrame,
    features_sql: str,
    labels: Sequence[str],
    estimators: Sequence[Forest | Boosting],
    tasks: int = FIT_TASKS,
) -> list[Ensemble]:
    """Fit one ensemble per estimator and label, returned in that order, concurrently on a shared binned dataset.

    Sampling depends only on the row key and the seed, and sums are exact. Results are therefore reproducible on any
    machine and with any number of executors.
    """
    with binned(train_df, features_sql, labels, tasks) as dataset:
        results = run_concurrently(
            dataset.spark,
            *(partial(_grow_ensembles, estimator, dataset) for estimator in estimators),
        )
    return [ensemble for ensembles in results for ensemble in ensembles]


def _grow_ensembles(
    method: Forest | Boosting, examples: BinnedDataset
) -> list[Ensemble]:
    broadcast = examples.spark.sparkContext.broadcast
    return [
        Ensemble(broadcast(list(trees)), examples.edges, method.seed)
        for trees in zip(*method.grow(examples))
    ]


def with_predictions(
    df: DataFrame, features_sql: str, ensembles: Mapping[str, Ensemble]
) -> DataFrame:
    """Score the array ``features_sql`` into one column per ensemble. The ensembles must have been fitted together."""
    broadcasts = [ensemble.trees for ensemble in ensembles.values()]
    edges = next(iter(ensembles.values())).edges

    @arrow_udf("array<double>")
    def predict_batch(features: pa.Array) -> pa.Array:
        bins = to_bins(features, edges)
        return as_arrays(
            np.stack([output(trees.value, bins) for trees in broadcasts], axis=1)
        )

    columns = {name: col("_outputs")[i] for i, name in enumerate(ensembles)}
    return (
        df.withColumn("_outputs", predict_batch(expr(features_sql)))
        .withColumns(columns)
        .drop("_outputs")
    )


def build_node_table(df: DataFrame, features_sql: str, ensemble: Ensemble) -> DataFrame:
    """Return one row per ``tree`` and ``node``, where ``cover`` counts the rows of ``df`` that reach the node.

    Node 0 is the root. A row goes to ``left`` if its feature at index ``place`` is at most ``threshold``, otherwise to
    ``right``; both are negative for leaves. ``value`` is what the node would contribute to the prediction as a leaf.
    """
    trees, edges = ensemble.trees, ensemble.edges

    def count_rows_per_leaf(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            bins = to_bins(batch[0], edges)
            for tree_idx, tree in enumerate(trees.value):
                counts[tree_idx] = counts.get(tree_idx, 0) + np.bincount(
                    find_leaves(tree, bins), minlength=len(tree)
                )
        for tree_idx, node_counts in counts.items():
            yield pa.record_batch(
                {
                    "tree": [tree_idx],
                    "reached": [node_counts[trees.value[tree_idx]["cut"] == LEAF]],
                }
            )

    def build_node_rows(counts: pa.Table) -> pa.Table:
        tree_idx = counts["tree"][0].as_py()
        tree = trees.value[tree_idx]
        is_leaf = tree["cut"] == LEAF
        left = tree["left"]
        cover = np.zeros(len(tree))
        cover[is_leaf] = sum(counts["reached"].to_numpy())
        for depth in reversed(range(tree["depth"].max())):
            level_mask = ~is_leaf & (tree["depth"] == depth)
            cover[level_mask] = cover[left[level_mask]] + cover[left[level_mask] + 1]
        split_fields = {
            "left": left,
            "right": left + 1,
            "place": tree["place"].astype(np.int32),
        }
        return pa.table(
            {
                "tree": np.full(len(tree), tree_idx, np.int32),
                "node": np.arange(len(tree), dtype=np.int32),
                **{
                    name: np.where(is_leaf, -1, indices)
                    for name, indices in split_fields.items()
                },
                "threshold": pa.array(
                    edges[tree["place"], np.where(is_leaf, 0, tree["cut"])],
                    mask=is_leaf,
                ),
                "cover": cover,
                "value": tree["value"].copy(),
            }
        )

    counts_df = df.selectExpr(f"{features_sql} AS inputs").mapInArrow(
        count_rows_per_leaf, "tree long, reached array<long>"
    )
    return counts_df.groupBy("tree").applyInArrow(build_node_rows, _NODE_TABLE_SCHEMA)


class BinnedDatasetCache(ExitStack):
    """Context manager that shares one binned training set between forecasters with the same matrix and features."""

    def __init__(self):
        super().__init__()
        self._lock, self._prepared = Lock(), {}

    def of(
        self, matrix: DataFrame, inputs: Sequence[str], tasks: int
    ) -> tuple[dict[str, float], BinnedDataset]:
        """Return the imputation means and binned dataset. The first caller computes them while the others block."""
        key = matrix, tuple(inputs), tasks
        with self._lock:
            if key not in self._prepared:
                means = compute_training_means(matrix, inputs)
                dataset_context = binned(
                    matrix.filter(IS_TRAIN), array_sql(means, means), TARGETS, tasks
                )
                self._prepared[key] = means, self.enter_context(dataset_context)
            return self._prepared[key]


@dataclass(frozen=True)
class TreeForecaster:
    """Forecaster with one tree ensemble per horizon. ``fill_means`` maps the features, in order, to imputation values.

    A forecaster saved as a Spark ML pipeline is still loaded and served as a pipeline.
    """

    ensembles: Mapping[str, Ensemble] | PipelineModel
    fill_means: Mapping[str, float]

    FILE, PIPELINE = "fill_means.json", "ensembles"

    @property
    def inputs(self) -> list[str]:
        """The feature names, in order."""
        return list(self.fill_means)

    @classmethod
    def fit(
        cls,
        matrix: DataFrame,
        estimator: type[Forest | Boosting],
        inputs: Sequence[str] = FORECAST_INPUTS,
        tasks: int = FIT_TASKS,
        shared: BinnedDatasetCache | None = None,
        **params,
    ) -> "TreeForecaster":
        """Fit all horizons on the training rows. Features with no training values are dropped."""
        trainer = estimator(**params)
        with BinnedDatasetCache() as local_cache:
            means, dataset = (shared or local_cache).of(matrix, inputs, tasks)
            return cls(dict(zip(PREDICTIONS, _grow_ensembles(trainer, dataset))), means)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add one prediction column per horizon."""
        features_sql = array_sql(self.inputs, self.fill_means)
        if isinstance(self.ensembles, PipelineModel):
            features_df = df.withColumn("features", array_to_vector(expr(features_sql)))
            return self.ensembles.transform(features_df).drop("features")
        return with_predictions(df, features_sql, self.ensembles)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, imputation means and feature names to a new directory."""
        if isinstance(self.ensembles, PipelineModel):
            self.ensembles.save(os.path.join(path, self.PIPELINE))
        else:
            for name, ensemble in self.ensembles.items():
                ensemble.save(spark, os.path.join(path, name))
        HadoopDirectory(spark, path).create_json(self.FILE, dict(self.fill_means))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeForecaster":
        """Load a saved model."""
        model_dir = HadoopDirectory(spark, path)
        if model_dir.exists(cls.PIPELINE):
            ensembles = PipelineModel.load(os.path.join(path, cls.PIPELINE))
        else:
            ensembles = {
                name: Ensemble.load(spark, os.path.join(path, name))
                for name in PREDICTIONS
            }
        return cls(ensembles, model_dir.read_json(cls.FILE))
