"""Path-dependent Tree SHAP, importance, pruning and the summary table.

Spark has no Tree SHAP.  We use the leaf decomposition: a leaf with value
``v`` whose path tests the distinct features ``D`` (``d`` of them) adds to
feature ``i`` in ``D``

    v * (o_i - z_i) * sum over S in D - {i} of
        |S|! (d - |S| - 1)! / d!  *  prod(o_j, j in S)  *  prod(z_j, j in D - S - {i})

where ``z_j`` is the product of child/parent cover ratios of the path's
splits on ``j`` and ``o_j`` is 1 when the row meets all of the path's
conditions on ``j``.  A row enters only through its ``o`` bits, so for every
leaf and feature the contribution of each of the ``2 ** d`` bit masks is
computed once on the driver from the (small) tree; a row's SHAP value is then
a sum of array lookups indexed by its masks.

Spark evaluates the features and every split test as columns; the lookups
run as vectorised NumPy over Arrow batches in ``mapInPandas`` (an array
lookup per leaf and feature does not fit in a generated expression for
hundreds of leaves).  Nothing is shuffled, and importance sums are combined
inside each task before any aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary import presets
from tributary.functions.readings import reading
from tributary.operators.trees import TreeModel, TreeNode, feature_frame, split_flags

# The lookup per leaf grows as 2 ** depth; refuse trees deeper than this.
MAX_SHAP_DEPTH = 12


@dataclass
class LeafTerms:
    """Lookup tables of one leaf: features on its path and contribution arrays."""

    leaf: TreeNode
    features: list[str]
    steps: list[tuple[TreeNode, bool]]  # (split node, went left)
    contributions: dict[str, list[float]]


def _weights(d: int) -> list[float]:
    return [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]


def _leaf_contributions(v: float, feats: list[str], z: dict[str, float]) -> dict[str, list[float]]:
    d = len(feats)
    w = _weights(d)
    out: dict[str, list[float]] = {}
    for i, fi in enumerate(feats):
        others = [j for j in range(d) if j != i]
        arr = []
        for mask in range(2 ** d):
            o = [(mask >> j) & 1 for j in range(d)]
            # Coefficients of prod over others of (z_j + o_j * t): coef[k] sums
            # the products over subsets S of size k.
            coef = [1.0]
            for j in others:
                nxt = [0.0] * (len(coef) + 1)
                for k, c in enumerate(coef):
                    nxt[k] += c * z[feats[j]]
                    nxt[k + 1] += c * o[j]
                coef = nxt
            total = sum(w[k] * coef[k] for k in range(d))
            arr.append(v * (o[i] - z[fi]) * total)
        out[fi] = arr
    return out


def leaf_terms(tree: TreeModel, class_index: int) -> list[LeafTerms]:
    """Per-leaf lookup tables for the SHAP values of one class probability."""
    if tree.depth() > MAX_SHAP_DEPTH:
        raise ValueError(f"tree {tree.model_id} is deeper than {MAX_SHAP_DEPTH}; its SHAP lookup would be too large")
    terms: list[LeafTerms] = []

    def walk(node: TreeNode, steps: list[tuple[TreeNode, bool]]):
        if node.is_leaf:
            feats: list[str] = []
            z: dict[str, float] = {}
            for parent, left in steps:
                child = tree.nodes[parent.left if left else parent.right]
                if parent.feature not in z:
                    feats.append(parent.feature)
                    z[parent.feature] = 1.0
                z[parent.feature] *= (child.cover / parent.cover) if parent.cover > 0 else 0.0
            contrib = _leaf_contributions(node.values[class_index], feats, z) if feats else {}
            terms.append(LeafTerms(node, feats, list(steps), contrib))
            return
        walk(tree.nodes[node.left], steps + [(node, True)])
        walk(tree.nodes[node.right], steps + [(node, False)])

    walk(tree.root, [])
    return terms


def _compile(tree: TreeModel, flags: dict[tuple[int, int], str], class_index: int) -> tuple:
    """(model_id, used features, leaves) as plain tuples and NumPy arrays.

    A leaf is (bits, lookups): per feature bit, the (flag column, went left)
    conditions; per feature, its contribution array indexed by bit mask.
    """
    leaves = []
    for lt in leaf_terms(tree, class_index):
        if not lt.features:
            continue
        bits = [[(flags[(tree.model_id, p.node_id)], left) for p, left in lt.steps if p.feature == f]
                for f in lt.features]
        leaves.append((bits, {f: np.asarray(v, dtype=np.float64) for f, v in lt.contributions.items()}))
    return (tree.model_id, tree.used_features(), leaves, tree.reported_features())


def _batch_explainer():
    """A self-contained function (batch, compiled tree) -> {feature: SHAP array}.

    It is built inside this factory so that it ships to Python workers by
    value, needing only NumPy there.
    """

    def batch_shap(pdf, compiled):
        _, used, leaves, _ = compiled
        n = len(pdf)
        acc = {f: np.zeros(n) for f in used}
        flag_cache = {}
        for bits, lookups in leaves:
            mask = np.zeros(n, dtype=np.int64)
            for bit, conds in enumerate(bits):
                o = np.ones(n, dtype=bool)
                for col, left in conds:
                    if col not in flag_cache:
                        flag_cache[col] = pdf[col].to_numpy(dtype=bool)
                    o &= flag_cache[col] if left else ~flag_cache[col]
                mask |= o.astype(np.int64) << bit
            for f, arr in lookups.items():
                acc[f] += arr[mask]
        return acc

    return batch_shap


def _prepared(rows: DataFrame, trees: list[TreeModel], value_of: Callable[[str], Column], with_values: bool,
              wanted: set[tuple[int, str]] | None = None):
    """``rows`` with their split flags and, ``with_values``, the values of all (or the ``wanted``) features of each tree."""
    keep = [presets.SAMPLE_KEY]
    frame = feature_frame(rows, trees, value_of, keep)
    value_cols: dict[tuple[int, str], str] = {}
    if with_values:
        from tributary.operators.trees import NUMERIC_PREFIX, sql_col

        extra = []
        for t in trees:
            for i, f in enumerate(t.reported_features()):
                if wanted is not None and (t.model_id, f) not in wanted:
                    continue
                name = f"_value_{t.model_id}_{i}"
                value_cols[(t.model_id, f)] = name
                extra.append(f"CAST({t.features[f].value_sql(NUMERIC_PREFIX)} AS DOUBLE) AS {sql_col(name)}")
        frame = frame.selectExpr("*", *extra)
    flagged, names = split_flags(frame, trees, keep + list(value_cols.values()))
    return flagged, names, value_cols


def tree_shap(rows: DataFrame, trees: Iterable[TreeModel], class_index: int = 2,
              value_of: Callable[[str], Column] = reading, with_values: bool = False) -> DataFrame:
    """(model_id, sample_id, feature, shap[, value]) for every row, tree and tested feature."""
    trees = list(trees)
    flagged, names, value_cols = _prepared(rows, trees, value_of, with_values)
    compiled = [_compile(t, names, class_index) for t in trees]
    key = presets.SAMPLE_KEY
    schema = "model_id bigint, sample_id bigint, feature string, shap double" + (", value double" if with_values else "")
    batch_shap = _batch_explainer()
    values = dict(value_cols)

    def explain(batches):
        for pdf in batches:
            ids = pdf[key].to_numpy()
            parts = []
            for ct in compiled:
                acc = batch_shap(pdf, ct)
                for f in ct[3]:
                    part = {"model_id": np.full(len(ids), ct[0], dtype=np.int64), key: ids,
                            "feature": f, "shap": acc[f]}
                    if with_values:
                        part["value"] = pdf[values[(ct[0], f)]].to_numpy(dtype=np.float64)
                    parts.append(pd.DataFrame(part))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return flagged.mapInPandas(explain, schema)


def tree_shap_sums(rows: DataFrame, trees: Iterable[TreeModel], class_index: int = 2,
                   value_of: Callable[[str], Column] = reading, with_values: bool = False) -> DataFrame:
    """(model_id, feature, sum_abs_shap, n_rows[, lo, hi]) over all rows; lo and hi span the feature's values.

    The per-row values never leave the task; Spark only adds up the partial
    sums, so importance costs one small aggregate however many rows there are.
    """
    trees = list(trees)
    flagged, names, value_cols = _prepared(rows, trees, value_of, with_values)
    compiled = [_compile(t, names, class_index) for t in trees]
    batch_shap = _batch_explainer()
    columns = ["model_id", "feature", "sum_abs_shap", "n_rows", *(["lo", "hi"] if with_values else [])]

    def summed(batches):
        for pdf in batches:
            out = []
            for ct in compiled:
                acc = batch_shap(pdf, ct)
                for f in ct[3]:
                    span = (pdf[value_cols[(ct[0], f)]].min(), pdf[value_cols[(ct[0], f)]].max()) if with_values else ()
                    out.append((ct[0], f, float(np.abs(acc[f]).sum()), len(pdf), *span))
            if out:
                yield pd.DataFrame(out, columns=columns)

    spans = (F.min("lo").alias("lo"), F.max("hi").alias("hi")) if with_values else ()
    partial = flagged.mapInPandas(summed, "model_id bigint, feature string, sum_abs_shap double, n_rows bigint"
                                  + (", lo double, hi double" if with_values else ""))
    return partial.groupBy("model_id", "feature").agg(
        F.sum("sum_abs_shap").alias("sum_abs_shap"), F.sum("n_rows").alias("n_rows"), *spans)


def shap_importance(shap_sums: DataFrame, features: DataFrame, keys: Sequence[str] = ("model_id",)) -> DataFrame:
    """Mean |SHAP| per (keys, feature) over all explained rows, ranked.

    ``shap_sums`` holds (keys, feature, sum_abs_shap, n_rows) as from
    :func:`tree_shap_sums`; ``features`` lists (keys, feature, feature_pos)
    of every model feature, and features without SHAP rows get 0.  Ties rank by feature_pos.  With keys the
    ranking window runs per model over its feature list; without, a
    distributed global rank is used.
    """
    from tributary.operators.ranking import global_rank

    keys = list(keys)
    means = shap_sums.select(*keys, "feature", (F.col("sum_abs_shap") / F.col("n_rows")).alias("mean_abs_shap"))
    joined = features.select(*keys, "feature", "feature_pos").join(means, [*keys, "feature"], "left").select(
        *keys, "feature", F.col("feature_pos").cast("int"),
        F.coalesce("mean_abs_shap", F.lit(0.0)).alias("mean_abs_shap"),
    )
    order = [F.col("mean_abs_shap").desc(), F.col("feature_pos").asc(), F.col("feature").asc()]
    if not keys:
        return global_rank(joined, order)
    return joined.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))


def prune(importance: DataFrame, keys: Sequence[str] = ("model_id",),
          threshold: float = presets.PRUNE_THRESHOLD, floor: int = presets.PRUNE_MIN_FEATURES) -> DataFrame:
    """Adds ``kept``: importance strictly above the threshold, or, when fewer
    than ``floor`` features pass, the ``floor`` best ranks."""
    keys = list(keys)
    above = F.col("mean_abs_shap") > F.lit(threshold)
    if keys:
        passing = F.count_if(above).over(Window.partitionBy(*keys))
    else:
        passing = importance.agg(F.count_if(above)).scalar()
    return importance.withColumn("kept", F.when(passing < floor, F.col("rank") <= floor).otherwise(above))


def _bin_summariser(n_bins: int):
    """A self-contained function (values, SHAP values, lo, hi) -> one tuple per bin that has rows.

    Bins are those of :func:`tributary.functions.binning.equal_width_bin`; a
    missing value falls in the first.  Like the explainer it ships by value.
    """

    def summarise(x, shap, lo, hi):
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        with np.errstate(invalid="ignore", over="ignore"):
            width = (hi - lo) / n_bins
            at = np.clip(np.nan_to_num(np.floor((x - lo) / width), nan=0.0), 0, n_bins - 1)
            at -= (at > 0) & (x < lo + at * width)
            at += (at < n_bins - 1) & (x >= lo + (at + 1) * width)
        at = at.astype(np.uint8 if n_bins < 256 else np.int64)
        order = np.argsort(at, kind="stable")
        bins, starts, sizes = np.unique(at[order], return_index=True, return_counts=True)
        x, shap = x[order], shap[order]
        known = ~np.isnan(x)
        return zip(bins.tolist(), sizes.tolist(), np.add.reduceat(known.astype(np.int64), starts).tolist(),
                   np.add.reduceat(np.where(known, x, 0.0), starts).tolist(), np.add.reduceat(shap, starts).tolist(),
                   np.minimum.reduceat(shap, starts).tolist(), np.maximum.reduceat(shap, starts).tolist())

    return summarise


def shap_summary(rows: DataFrame, trees: Iterable[TreeModel], shap_sums: DataFrame, importance: DataFrame,
                 class_index: int = 2, value_of: Callable[[str], Column] = reading,
                 top: int = 20, n_bins: int = 10) -> DataFrame:
    """The numbers behind a SHAP summary chart, for the ``top`` features of each tree.

    Per feature: its rank, and per equal-width bin of the feature's value
    the row count, mean value and the mean, minimum and maximum SHAP value.
    ``shap_sums`` are those of :func:`tree_shap_sums` over the same rows, with
    values.  Every task sums up its rows by bin, so what is shuffled does not
    grow with the rows.
    """
    # One row per tree and top feature: small fitted state, like the trees.
    best = {(r["model_id"], r["feature"]): (r["rank"], *(math.nan if v is None else v for v in (r["lo"], r["hi"])))
            for r in importance.where(F.col("rank") <= top).join(shap_sums, ["model_id", "feature"])
            .select("model_id", "feature", "rank", "lo", "hi").collect()}
    trees = list(trees)
    flagged, names, value_cols = _prepared(rows, trees, value_of, True, set(best))
    compiled = [_compile(t, names, class_index) for t in trees]
    batch_shap, summarise = _batch_explainer(), _bin_summariser(n_bins)
    columns = ["model_id", "feature", "rank", "bin", "n_rows", "n_values", "sum_value", "sum_shap", "min_shap", "max_shap"]

    def binned(batches):
        for pdf in batches:
            out = []
            for ct in compiled if len(pdf) else ():
                acc = batch_shap(pdf, ct)
                for f in ct[3]:
                    if (ct[0], f) in best:
                        rank, lo, hi = best[(ct[0], f)]
                        x = pdf[value_cols[(ct[0], f)]].to_numpy(dtype=np.float64)
                        out += [(ct[0], f, rank, *b) for b in summarise(x, acc[f], lo, hi)]
            if out:
                yield pd.DataFrame(out, columns=columns)

    partial = flagged.mapInPandas(binned, "model_id bigint, feature string, rank int, bin int, n_rows bigint, n_values bigint, "
                                  "sum_value double, sum_shap double, min_shap double, max_shap double")
    total = partial.groupBy("model_id", "feature", "rank", "bin").agg(
        *(F.sum(c).alias(c) for c in ("n_rows", "n_values", "sum_value", "sum_shap")),
        F.min("min_shap").alias("min_shap"), F.max("max_shap").alias("max_shap"))
    return total.select(
        "model_id", "feature", "rank", "bin", "n_rows",
        F.when(F.col("n_values") > 0, F.col("sum_value") / F.col("n_values")).alias("mean_value"),
        (F.col("sum_shap") / F.col("n_rows")).alias("mean_shap"), "min_shap", "max_shap")


def linear_shap(rows: DataFrame, coefficients: dict[str, float], means: dict[str, float],
                keys: Sequence[str] = (presets.SAMPLE_KEY,)) -> DataFrame:
    """(keys, feature, shap) with ``shap = coef * (x - mean)`` for a linear model."""
    items = [
        F.struct(F.lit(f).alias("feature"),
                 (F.lit(float(c)) * (F.col(f) - F.lit(float(means[f])))).alias("shap"))
        for f, c in coefficients.items()
    ]
    return rows.select(*keys, F.explode(F.array(*items)).alias("s")).select(*keys, "s.feature", "s.shap")
