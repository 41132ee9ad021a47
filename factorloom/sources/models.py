"""Fitted models and their serialization to plain tables that any tool can read.

A linear model is stored as one row per feature, and boosted trees as one row per node. Features are
matched to columns by exact name. Missing columns, nulls and non-finite values are imputed with the
training mean.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.columns import quoted, require_columns
from factorloom.functions.numeric import double_sql, is_finite_sql, balanced_sum_sql
from factorloom.sources.tables import create_local_df, read_table, write_table

INTERCEPT = "(intercept)"
MAX_MODEL_TERMS = 100_000


class Model(ABC):
    """A fitted model that predicts from named columns and can be validated and explained."""

    @property
    @abstractmethod
    def features(self) -> list[str]:
        """The names of the model's input columns."""

    @abstractmethod
    def predict(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        """Return predictions for a batch containing all :attr:`features`, with nulls as NaN."""

    def part_reading(self, feature: str) -> Model:
        """Return a possibly cheaper submodel that responds identically to changes in a feature."""
        return self


class TableModel(Model):
    """A model that can be stored as a table with ``SCHEMA`` and compiled to a SQL expression."""

    SCHEMA: ClassVar[str]

    @abstractmethod
    def rows(self) -> Sequence[tuple]:
        """Serialize the model to table rows."""

    @abstractmethod
    def sql(self, columns: Iterable[str]) -> str:
        """Return a non-null SQL prediction expression for a table with the given columns."""


class Term(NamedTuple):
    """A linear term that contributes ``coefficient * (value - mean) / scale``, or 0 if missing."""

    feature: str
    mean: float
    scale: float
    coefficient: float


@dataclass(frozen=True)
class LinearModel(TableModel):
    """A fitted pipeline of mean imputation, scaling and a linear predictor."""

    SCHEMA = "feature string, mean double, scale double, coefficient double"

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> LinearModel:
        """Build a model from the rows of a model table."""
        terms = {
            row.feature: Term(*(row[field] for field in Term._fields)) for row in rows
        }
        if INTERCEPT not in terms:
            raise ValueError(f"the model has no {INTERCEPT} row")
        return cls(terms.pop(INTERCEPT).coefficient, tuple(sorted(terms.values())))

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    def effective_terms(self, columns: Iterable[str]) -> list[Term]:
        """Return the terms with a nonzero coefficient whose feature is in ``columns``."""
        available = set(columns)
        return [
            term
            for term in self.terms
            if term.coefficient != 0 and term.feature in available
        ]

    def predict(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        predictions = np.full(n_rows, self.intercept, float)
        for feature, mean, scale, coefficient in self.effective_terms(self.features):
            centred = columns[feature] - mean
            predictions += np.where(np.isfinite(centred), centred, 0) * (
                coefficient / scale
            )
        return predictions

    def part_reading(self, feature: str) -> LinearModel:
        return LinearModel(0.0, tuple(self.effective_terms([feature])))

    def rows(self) -> list[Term]:
        """Return the terms followed by the intercept row."""
        return [*self.terms, Term(INTERCEPT, 0.0, 1.0, self.intercept)]

    def sql(self, columns: Iterable[str]) -> str:
        """Return the prediction as a SQL expression, omitting features with a zero coefficient."""
        terms = [
            f"IF({is_finite_sql(quoted(feature))},"
            f" ({quoted(feature)} - {double_sql(mean)}) * {double_sql(coefficient / scale)}, 0D)"
            for feature, mean, scale, coefficient in self.effective_terms(columns)
        ]
        return balanced_sum_sql([double_sql(self.intercept), *terms])


class Node(NamedTuple):
    """A tree node: a leaf with a ``value``, or a split of the ``n_rows`` training rows it received.

    The root is node 1. Node ``k`` routes a row to ``2k`` if its ``feature`` value is at most
    ``threshold``, and to ``2k + 1`` otherwise. Missing values are imputed with ``fill``.
    """

    tree: int
    node: int
    feature: str | None
    threshold: float | None
    fill: float | None
    value: float | None
    n_rows: int


@dataclass(frozen=True)
class TreeModel(TableModel):
    """An ensemble of regression trees that predicts the sum of the leaf values a row reaches."""

    SCHEMA = (
        "tree int, node int, feature string, threshold double, fill double, "
        "value double, n_rows long"
    )

    nodes: tuple[Node, ...]

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> TreeModel:
        """Build a model from the rows of a model table. Raise if a node is missing."""
        nodes = {
            (row.tree, row.node): Node(*(row[name] for name in Node._fields))
            for row in rows
        }
        for (tree_id, node_id), node in nodes.items():
            required_ids = (
                [1] if node.feature is None else [1, 2 * node_id, 2 * node_id + 1]
            )
            if missing_ids := [i for i in required_ids if (tree_id, i) not in nodes]:
                raise ValueError(
                    f"tree {tree_id} of the model lacks node {missing_ids[0]}"
                )
        return cls(tuple(nodes[key] for key in sorted(nodes)))

    @property
    def features(self) -> list[str]:
        return sorted({node.feature for node in self.nodes} - {None})

    def predict(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        predictions = np.zeros(n_rows)
        for tree in self._trees:
            stack = [(1, np.arange(n_rows))]
            while stack:
                node_id, indices = stack.pop()
                if (node := tree[node_id]).feature is None:
                    predictions[indices] += node.value
                    continue
                values = columns[node.feature][indices]
                left_mask = (
                    np.where(np.isfinite(values), values, node.fill) <= node.threshold
                )
                stack += [
                    (2 * node_id, indices[left_mask]),
                    (2 * node_id + 1, indices[~left_mask]),
                ]
        return predictions

    def part_reading(self, feature: str) -> TreeModel:
        return self.only({node.tree for node in self.nodes if node.feature == feature})

    def only(self, tree_ids: Container[int]) -> TreeModel:
        """Return a model containing only the given trees."""
        return TreeModel(tuple(node for node in self.nodes if node.tree in tree_ids))

    def rows(self) -> tuple[Node, ...]:
        return self.nodes

    def sql(self, columns: Iterable[str]) -> str:
        """Compile the trees to nested IFs in which missing values take the else branch."""
        available = set(columns)
        max_double = double_sql(sys.float_info.max)

        def compile_node(tree: dict[int, Node], node_id: int) -> str:
            if (node := tree[node_id]).feature is None:
                return double_sql(node.value)
            value = f"double({quoted(node.feature)})"
            threshold = double_sql(node.threshold)
            default_child = 2 * node_id + (node.fill > node.threshold)
            if node.feature not in available:
                return compile_node(tree, default_child)
            low, high = (
                (f">= -{max_double}", threshold)
                if default_child % 2
                else (f"> {threshold}", max_double)
            )
            branches = f"{compile_node(tree, default_child ^ 1)}, {compile_node(tree, default_child)}"
            return f"IF({value} {low} AND {value} <= {high}, {branches})"

        return balanced_sum_sql([compile_node(tree, 1) for tree in self._trees])

    @cached_property
    def _trees(self) -> list[dict[int, Node]]:
        trees: dict[int, dict[int, Node]] = {}
        for node in self.nodes:
            trees.setdefault(node.tree, {})[node.node] = node
        return list(trees.values())


def models_to_df(
    spark: SparkSession,
    models: Mapping[Sequence, TableModel],
    key_schema: str,
    model_cls: type[TableModel] = LinearModel,
) -> DataFrame:
    """Serialize models of one class to a DataFrame, prefixed with the ``key_schema`` columns."""
    rows = [(*key, *row) for key, model in models.items() for row in model.rows()]
    return create_local_df(spark, rows, f"{key_schema}, {model_cls.SCHEMA}")


def save_models(
    spark: SparkSession, models: Mapping[str, TableModel], path: str
) -> None:
    """Overwrite a model table with the given named models, which may be of different types."""
    by_type: dict[type, dict] = {} if models else {LinearModel: {}}
    for name, model in models.items():
        by_type.setdefault(type(model), {})[(name,)] = model
    dfs = (
        models_to_df(spark, group, "model_name string", cls)
        for cls, group in by_type.items()
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    write_table(combined.coalesce(1), path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the linear model rows from a model table."""
    df = require_columns(read_table(spark, path), ["model_name", *Term._fields], path)
    return df.filter(F.col("tree").isNull()) if "tree" in df.columns else df


def load_model(spark: SparkSession, path: str, name: str | None = None) -> TableModel:
    """Load the named model, or the table's only model if no name is given. Raise if not found."""
    df = read_table(spark, path)
    has_trees = "tree" in df.columns
    require_columns(df, ["model_name", *(Node if has_trees else Term)._fields], path)
    model_df = df if name is None else df.filter(F.col("model_name") == name)
    rows = model_df.take(MAX_MODEL_TERMS + 1)
    names = {row.model_name for row in rows}
    if not names:
        raise LookupError(
            f"{path} holds no model" + (f" named {name!r}" if name else "")
        )
    if len(names) > 1:
        raise LookupError(f"{path} holds several models; name one of {sorted(names)}")
    if len(rows) > MAX_MODEL_TERMS:
        raise ValueError(f"the model in {path} has over {MAX_MODEL_TERMS} terms")
    return (
        TreeModel if has_trees and rows[0].tree is not None else LinearModel
    ).from_rows(rows)
