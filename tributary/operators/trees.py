"""Decision trees as node tables, compiled to Spark expressions.

A tree is small fitted state: at most ``2 ** (depth + 1) - 1`` nodes.  It is
held on the driver as a node table and applied to rows as a nested ``when``
expression, so scoring is a projection inside whole-stage code generation,
with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.readings import reading

N_CLASSES = 3

# Prefix of the parsed numeric copy of a source column in a feature frame; the
# raw column stays for indicator tests, as a column may serve as both.
NUMERIC_PREFIX = "_num_"

# Name given to a saved split node that has no feature: no row meets its test.
UNNAMED_SPLIT = "\u0000unnamed split "


def sql_double(x: float | None) -> str:
    """A double literal in Spark SQL text."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    x = float(x)
    if x != x:
        return "CAST('NaN' AS DOUBLE)"
    if x in (float("inf"), float("-inf")):
        return f"CAST('{'-' if x < 0 else ''}Infinity' AS DOUBLE)"
    return f"{x!r}D"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_col(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
LEAF_FIELDS = "leaf_id int, proba_0 double, proba_1 double, proba_2 double, y_pred int, y_pred_confidence double"


@dataclass(frozen=True)
class FeatureSpec:
    """One model feature: a numeric column (filled with ``impute_value``)
    or a 0/1 indicator of ``source_column == category``."""

    feature_pos: int
    feature: str
    source_column: str | None
    category: str | None = None
    impute_value: float | None = None

    def value_sql(self, numeric_prefix: str = "") -> str:
        """SQL text of the value over a frame whose numeric sources are doubles
        named ``numeric_prefix + source_column``."""
        if self.source_column is None:
            return "CAST(NULL AS DOUBLE)"
        if self.category is not None:
            return f"(CASE WHEN {sql_col(self.source_column)} = {sql_string(self.category)} THEN 1.0D ELSE 0.0D END)"
        src = sql_col(numeric_prefix + self.source_column)
        if self.impute_value is not None:
            return f"coalesce({src}, {sql_double(self.impute_value)})"
        return src

    def value(self, value_of: Callable[[str], Column] = reading) -> Column:
        if self.source_column is None:
            return F.lit(None).cast("double")
        if self.category is not None:
            return F.when(F.col(self.source_column) == F.lit(self.category), F.lit(1.0)).otherwise(F.lit(0.0))
        v = value_of(self.source_column)
        if self.impute_value is not None:
            v = F.coalesce(v, F.lit(float(self.impute_value)))
        return v


@dataclass
class TreeNode:
    node_id: int
    depth: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    n_rows: int
    cover: float
    values: tuple[float, ...]
    path: str = ""

    @property
    def is_leaf(self) -> bool:
        return self.left is None or self.right is None


@dataclass
class TreeModel:
    model_id: int
    nodes: dict[int, TreeNode]
    features: dict[str, FeatureSpec] = field(default_factory=dict)

    @property
    def root(self) -> TreeNode:
        return self.nodes[0]

    def leaves(self) -> list[TreeNode]:
        return [n for n in self.nodes.values() if n.is_leaf]

    def depth(self) -> int:
        return max(n.depth for n in self.nodes.values())

    def used_features(self) -> list[str]:
        """Features tested somewhere in the tree, in feature position order."""
        used = {n.feature for n in self.nodes.values() if not n.is_leaf}
        return sorted(used, key=lambda f: (self.features[f].feature_pos, f))

    def reported_features(self) -> list[str]:
        """Tested features that have a name (splits without one are internal)."""
        return [f for f in self.used_features() if not f.startswith(UNNAMED_SPLIT)]


def predicted_class(values: Sequence[float]) -> tuple[int, float]:
    """The most probable class (lowest code on ties) and its probability."""
    best = 0
    for c in range(1, len(values)):
        if values[c] > values[best]:
            best = c
    return best, float(values[best])


def feature_frame(rows: DataFrame, trees: Iterable[TreeModel], value_of: Callable[[str], Column] = reading,
                  keep: Sequence[str] = (presets.SAMPLE_KEY,)) -> DataFrame:
    """``keep``, every categorical source as is, and every numeric source as
    a double named ``NUMERIC_PREFIX + column``.

    Parsing happens once per row here, not once per tree node.
    """
    numeric = sorted({f.source_column for t in trees for f in t.features.values()
                      if f.category is None and f.source_column is not None})
    categorical = sorted({f.source_column for t in trees for f in t.features.values()
                          if f.category is not None and f.source_column is not None})
    cols = [F.col(c) for c in keep]
    cols += [value_of(c).cast("double").alias(NUMERIC_PREFIX + c) for c in numeric]
    cols += [F.col(c) for c in categorical if c not in keep]
    return rows.select(*cols)


def split_flags(rows: DataFrame, trees: Iterable[TreeModel], keep: Sequence[str]) -> tuple[DataFrame, dict]:
    """Adds one boolean column per split node (``feature <= threshold``).

    Trees then test these columns, so each split is evaluated once per row
    however many leaves or features refer to it.  A missing value goes right.
    """
    names: dict[tuple[int, int], str] = {}
    exprs = [sql_col(c) for c in keep]
    for t in trees:
        for n in t.nodes.values():
            if not n.is_leaf:
                name = f"_split_{t.model_id}_{n.node_id}"
                names[(t.model_id, n.node_id)] = name
                x = t.features[n.feature].value_sql(NUMERIC_PREFIX)
                exprs.append(f"coalesce({x} <= {sql_double(n.threshold)}, false) AS {sql_col(name)}")
    return rows.selectExpr(*exprs), names


def score(rows: DataFrame, trees: Iterable[TreeModel], value_of: Callable[[str], Column] = reading,
          keep: Sequence[str] = (presets.SAMPLE_KEY,)) -> DataFrame:
    """(model_id, *keep, leaf_id, proba_0..2, y_pred, y_pred_confidence) for every row and tree.

    Features are parsed once, every split is evaluated once into a flag
    column, and all trees are stacked with an explode: one pass over the
    rows, no shuffle.
    """
    trees = list(trees)
    frame = feature_frame(rows, trees, value_of, keep)
    flagged, names = split_flags(frame, trees, keep)

    def leaf_sql(node: TreeNode) -> str:
        y, conf = predicted_class(node.values)
        probs = ", ".join(f"'proba_{c}', {sql_double(node.values[c])}" for c in range(N_CLASSES))
        return (f"named_struct('leaf_id', {int(node.node_id)}, {probs}, 'y_pred', {int(y)}, "
                f"'y_pred_confidence', {sql_double(conf)})")

    def rec(t: TreeModel, node_id: int) -> str:
        node = t.nodes[node_id]
        if node.is_leaf:
            return leaf_sql(node)
        flag = sql_col(names[(t.model_id, node_id)])
        return f"(CASE WHEN {flag} THEN {rec(t, node.left)} ELSE {rec(t, node.right)} END)"

    per_tree = ", ".join(
        f"named_struct('model_id', CAST({int(t.model_id)} AS BIGINT), 'leaf', {rec(t, t.root.node_id)})"
        for t in trees
    )
    exploded = flagged.selectExpr(*[sql_col(c) for c in keep], f"explode(array({per_tree})) AS t")
    return exploded.select("t.model_id", *keep, "t.leaf.*")


def score_keyed(rows: DataFrame, models: dict[int, TreeModel], key: str,
                value_of: Callable[[str], Column] = reading, keep: Sequence[str] = (presets.SAMPLE_KEY,)) -> DataFrame:
    """Scores each row with the one tree whose key is in column ``key``.

    Used for cross-validation, where a held-out row is scored by its own
    fold's tree: still one projection over the rows, no join.
    """
    trees = list(models.values())
    cols = list(dict.fromkeys([*keep, key]))
    frame = feature_frame(rows, trees, value_of, cols)
    flagged, names = split_flags(frame, trees, cols)

    def leaf_sql(node: TreeNode) -> str:
        y, conf = predicted_class(node.values)
        probs = ", ".join(f"'proba_{c}', {sql_double(node.values[c])}" for c in range(N_CLASSES))
        return (f"named_struct('leaf_id', {int(node.node_id)}, {probs}, 'y_pred', {int(y)}, "
                f"'y_pred_confidence', {sql_double(conf)})")

    def rec(t: TreeModel, node_id: int) -> str:
        node = t.nodes[node_id]
        if node.is_leaf:
            return leaf_sql(node)
        flag = sql_col(names[(t.model_id, node_id)])
        return f"(CASE WHEN {flag} THEN {rec(t, node.left)} ELSE {rec(t, node.right)} END)"

    cases = " ".join(f"WHEN {int(k)} THEN {rec(t, t.root.node_id)}" for k, t in models.items())
    out = flagged.selectExpr(*[sql_col(c) for c in cols], f"(CASE {sql_col(key)} {cases} END) AS leaf")
    return out.select(*cols, "leaf.*")


# Saved models are configuration-sized; refuse tables that are clearly not.
MAX_SAVED_MODELS = 10_000
MAX_NODES_PER_MODEL = 2 ** 16


MAX_SAVED_NODE_ROWS = 1_000_000


def load_saved_trees(tree_nodes: DataFrame, model_features: DataFrame) -> list[TreeModel]:
    """Reads saved trees and their feature lists into node tables.

    Both tables are configuration-sized; each is collected in one job,
    refusing more than a fixed number of rows.
    """
    node_rows = tree_nodes.limit(MAX_SAVED_NODE_ROWS + 1).collect()
    feat_rows = model_features.limit(MAX_SAVED_NODE_ROWS + 1).collect()
    if len(node_rows) > MAX_SAVED_NODE_ROWS or len(feat_rows) > MAX_SAVED_NODE_ROWS:
        raise ValueError(f"saved model tables exceed {MAX_SAVED_NODE_ROWS} rows")
    feats: dict[int, dict[str, FeatureSpec]] = {}
    for r in feat_rows:
        imp = r["impute_value"]
        imp = None if imp is None or imp != imp else float(imp)
        feats.setdefault(r["model_id"], {})[r["feature"]] = FeatureSpec(
            r["feature_pos"], r["feature"], r["source_column"], r["category"], imp)
    nodes: dict[int, dict[int, TreeNode]] = {}
    for r in node_rows:
        nodes.setdefault(r["model_id"], {})[r["node_id"]] = TreeNode(
            node_id=r["node_id"], depth=r["depth"], feature=r["feature"],
            threshold=None if r["threshold"] is None else float(r["threshold"]),
            left=r["left_child"], right=r["right_child"], n_rows=r["n_rows"], cover=float(r["cover"]),
            values=(float(r["value_0"]), float(r["value_1"]), float(r["value_2"])),
        )
    if len(nodes) > MAX_SAVED_MODELS or any(len(v) > MAX_NODES_PER_MODEL for v in nodes.values()):
        raise ValueError("too many saved models or nodes per model")
    models = []
    for m in sorted(nodes):
        specs = dict(feats.get(m, {}))
        for n in nodes[m].values():
            if n.is_leaf:
                continue
            if n.feature is None:
                # A split without a feature: its test is never true.
                n.feature = f"{UNNAMED_SPLIT}{n.node_id}"
            if n.feature not in specs:
                # A feature missing from the feature list has no value.
                specs[n.feature] = FeatureSpec(10 ** 9, n.feature, None)
        models.append(TreeModel(m, nodes[m], specs))
    return models


def leaf_table(spark, trees: Iterable[TreeModel]) -> DataFrame:
    """(model_id, leaf_id) of every leaf: one row per leaf of small trees."""
    rows = [(t.model_id, n.node_id) for t in trees for n in t.leaves()]
    return spark.createDataFrame(rows, "model_id bigint, leaf_id int")
