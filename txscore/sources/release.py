"""A model release: six small tables that are fitted, published and loaded together.

Table sizes depend on the models rather than the data volume, and are checked before loading.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txscore.runtime import run_concurrently
from txscore.sources import files
from txscore.sources.schemas import SCHEMAS
from txscore.sources.tables import create_constant_table, get_table_path
from txscore.sources.versions import VersionedFolder

MAX_TABLE_BYTES = 256 * 2**20
RELEASE_TABLES = (
    "bin_edges",
    "length_buckets",
    "embedding_sizes",
    "column_lists",
    "tree_models",
    "network_weights",
)

Tensors = dict[str, np.ndarray]


class ReleaseError(ValueError):
    """Raised when a release is incomplete or its tables are inconsistent."""


class EmbeddingSize(NamedTuple):
    """A feature's highest valid code and its embedding dimension."""

    cardinality: int
    width: int


class Split(NamedTuple):
    """A split condition comparing one feature to a threshold with `gt` or `eq`. Both are false for a null input."""

    feature: str
    op: str
    threshold: float


class Tree(NamedTuple):
    """An oblivious decision tree, with one split per level. If split i is true, it adds 2**i to the leaf index."""

    splits: Sequence[Split]
    leaves: np.ndarray


class TreeModel(NamedTuple):
    """A boosted tree ensemble with its input features and their categorical subset. Leaf values sum to a logit."""

    inputs: Sequence[str]
    categorical: Sequence[str]
    trees: Sequence[Tree]


def get_input_list_names(model_name: str) -> tuple[str, str]:
    """Return the names of a tree model's input and categorical column lists: `cols_9` and `cats_9` for `model_9`."""
    model_no = model_name.removeprefix("model_")
    return f"cols_{model_no}", f"cats_{model_no}"


class Release:
    """A model release stored in a folder. Tables are loaded lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def latest(cls, spark: SparkSession, versions: str) -> "Release":
        """Open the latest published release in the `versions` folder."""
        return cls(spark, VersionedFolder(spark, versions).current().path)

    def _load(self, table_name: str) -> pa.Table:
        path = get_table_path(self.folder, table_name)
        if not files.exists(self.spark, path):
            raise ReleaseError(f"{path} is missing")
        if files.size_in_bytes(self.spark, path) > MAX_TABLE_BYTES:
            raise ReleaseError(f"{path} is too large for a model table")
        table = self.spark.read.schema(SCHEMAS[table_name]).parquet(path).toArrow()
        if cols_with_nulls := [
            name for name in table.column_names if table[name].null_count
        ]:
            raise ReleaseError(
                f"{path}: {', '.join(cols_with_nulls)} is missing or holds nulls"
            )
        return table

    @cached_property
    def bin_edges(self) -> dict[str, list[float]]:
        """Ascending bin edges of each numeric feature."""
        return {
            row["feature"]: row["edges"] for row in self._load("bin_edges").to_pylist()
        }

    @cached_property
    def length_map(self) -> dict[int, int]:
        """The padded length of each sequence length."""
        return {
            row["sequence_length"]: row["padded_length"]
            for row in self._load("length_buckets").to_pylist()
        }

    @cached_property
    def embedding_sizes(self) -> dict[str, EmbeddingSize]:
        """Embedding sizes of the transaction features and of `product`, in model order."""
        rows = self._load("embedding_sizes").sort_by("feature_no").to_pylist()
        return {
            row["feature"]: EmbeddingSize(row["cardinality"], row["width"])
            for row in rows
        }

    @property
    def cardinalities(self) -> dict[str, int]:
        """The highest valid code of each feature in `embedding_sizes`."""
        return {
            feature: size.cardinality for feature, size in self.embedding_sizes.items()
        }

    @cached_property
    def _column_lists(self) -> dict[str, list[str]]:
        return {
            row["list_name"]: row["column_names"]
            for row in self._load("column_lists").to_pylist()
        }

    def column_list(self, name: str) -> list[str]:
        """Return the named column list: an allow-list or a tree model's input columns."""
        return self._pick(self._column_lists, [name], "column list")[name]

    def tree_models(self, names: Sequence[str] | None = None) -> dict[str, TreeModel]:
        """Load the named tree models (all by default) with their input column lists."""
        trees_by_model = defaultdict(list)
        for row in self._load("tree_models").sort_by("tree_no").to_pylist():
            trees_by_model[row["model_name"]].append(
                Tree(
                    [Split(**split) for split in row["splits"]], np.array(row["leaves"])
                )
            )
        return {
            name: TreeModel(*map(self.column_list, get_input_list_names(name)), trees)
            for name, trees in self._pick(trees_by_model, names, "tree model").items()
        }

    def networks(self, names: Sequence[str] | None = None) -> dict[str, Tensors]:
        """Load the weight tensors of the named networks (all by default)."""
        table = self._load("network_weights")
        networks = defaultdict(dict)
        for row, weights in zip(
            table.drop_columns("weights").to_pylist(), table["weights"]
        ):
            if math.prod(row["shape"]) != len(weights):
                raise ReleaseError(
                    f"{row['model_name']}: {row['tensor_name']} does not fill its shape"
                )
            networks[row["model_name"]][
                row["tensor_name"]
            ] = weights.values.to_numpy().reshape(row["shape"])
        return self._pick(networks, names, "network")

    def _pick(self, available: Mapping, names: Sequence[str] | None, kind: str) -> dict:
        names = sorted(available) if names is None else names
        if missing := [name for name in names if name not in available]:
            raise ReleaseError(f"{self.folder} lacks the {kind} {', '.join(missing)}")
        return {name: available[name] for name in names}


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the named tables concurrently as Parquet to a new folder."""
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(get_table_path(folder, name)),
        tables,
    )


def publish_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> Release:
    """Publish the given tables together as the next version of `folder`, and return that version as a `Release`."""
    with VersionedFolder(spark, folder).publishing() as path:
        write_tables(spark, path, tables)
    return Release(spark, path)


def build_bin_edges_table(
    spark: SparkSession, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build the `bin_edges` release table."""
    return create_constant_table(spark, edges.items(), SCHEMAS["bin_edges"])


def build_length_buckets_table(
    spark: SparkSession, length_map: Mapping[int, int]
) -> DataFrame:
    """Build the `length_buckets` release table."""
    return create_constant_table(spark, length_map.items(), SCHEMAS["length_buckets"])


def build_embedding_sizes_table(
    spark: SparkSession, sizes: Mapping[str, EmbeddingSize]
) -> DataFrame:
    """Build the `embedding_sizes` release table."""
    rows = [
        (feature, feature_no, *size)
        for feature_no, (feature, size) in enumerate(sizes.items())
    ]
    return create_constant_table(spark, rows, SCHEMAS["embedding_sizes"])


def build_column_lists_table(
    spark: SparkSession, lists: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build the `column_lists` release table."""
    return create_constant_table(spark, lists.items(), SCHEMAS["column_lists"])


def get_input_lists(models: Mapping[str, TreeModel]) -> dict[str, Sequence[str]]:
    """Return the column lists that must be stored with the tree models, keyed by list name."""
    return {
        list_name: columns
        for name, model in models.items()
        for list_name, columns in zip(
            get_input_list_names(name), (model.inputs, model.categorical)
        )
    }


def build_tree_models_table(
    spark: SparkSession, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Build the `tree_models` release table, with one row per tree."""
    rows = [
        (name, tree_no, [split._asdict() for split in tree.splits], tree.leaves)
        for name, model in models.items()
        for tree_no, tree in enumerate(model.trees)
    ]
    return create_constant_table(spark, rows, SCHEMAS["tree_models"])


def build_network_weights_table(
    spark: SparkSession, networks: Mapping[str, Tensors]
) -> DataFrame:
    """Build the `network_weights` release table, with one row per flattened tensor."""
    rows = [
        (name, tensor_name, tensor.shape, tensor.ravel())
        for name, tensors in networks.items()
        for tensor_name, tensor in tensors.items()
    ]
    return create_constant_table(spark, rows, SCHEMAS["network_weights"])
