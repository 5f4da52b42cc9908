"""Class-weighted CART training, level by level, for many trees at once.

MLlib's tree merges sibling leaves that predict the same class and limits
thresholds to ``maxBins``, which changes the probabilities that log loss,
calibration and SHAP read.  This trainer reproduces exact CART instead:

1. Rows carry the keys ``_tree`` of the trees that learn from them (a fold, a
   variant, ...).  They are packed once into blocks of coded columns, which all
   levels read.  Tasks walk each row down the splits chosen so far; rows in
   finished leaves drop out.
2. Per (tree, node, feature, value) the tasks count their rows of each class,
   and Spark adds up these counts.  Counts stay integers and class weights
   apply afterwards, so results do not depend on partitioning.
3. Running counts in value order give every threshold (midpoints of
   adjacent distinct values; ``x <= t`` goes left); each side needs
   ``min_leaf`` rows.  A node's values are cut into stretches, so that no
   feature is gathered in one task.  Indicators split a category from the rest.
4. The largest weighted Gini decrease wins; decreases equal to 12 decimals
   tie, going to the lower feature position, then the lower threshold.

Only the winning split per node reaches the driver: at most ``2 ** depth``
rows per tree per level.  Its counts on both sides are those of the child
nodes, so the leaves need no further pass over the rows.  All trees of a
cross-validation share each level's pass: a row is read once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tributary import presets
from tributary.operators import running
from tributary.operators.trees import FeatureSpec, TreeModel, TreeNode, sql_double, sql_string
from tributary.session import materialize

TREE = "_tree"
N_CLASSES = 3
CLASSES = tuple(range(N_CLASSES))


@dataclass
class GrownNode:
    path: str
    depth: int
    counts: tuple[int, ...] = ()
    feature: FeatureSpec | None = None
    threshold: float | None = None

    @property
    def n_rows(self) -> int:
        return int(sum(self.counts))


@dataclass
class GrownTree:
    key: int
    weights: dict[int, float]
    medians: dict[str, float]
    nodes: dict[str, GrownNode] = field(default_factory=dict)

    def cover(self, node: GrownNode) -> float:
        return float(sum(self.weights.get(c, 0.0) * n for c, n in enumerate(node.counts)))

    def proba(self, node: GrownNode) -> tuple[float, ...]:
        w = [self.weights.get(c, 0.0) * n for c, n in enumerate(node.counts)]
        total = sum(w)
        return tuple((x / total) if total > 0 else 0.0 for x in w)


@dataclass(frozen=True)
class Step:
    """One split on the way of a row: from node ``at`` to ``left`` or ``right``, by its value in ``column``."""

    at: int
    column: str
    threshold: float
    category: str | None
    missing_left: bool
    left: int
    right: int

    def goes_left(self, values: pa.Array) -> np.ndarray:
        """For each of the column's distinct values, and last for a missing one, whether it goes left."""
        if self.category is None:
            known = values.to_numpy(zero_copy_only=False) <= self.threshold
        else:
            known = np.array([(1.0 if v == self.category else 0.0) <= self.threshold for v in values.to_pylist()], dtype=bool)
        return np.append(known, self.missing_left)


@dataclass(frozen=True)
class Walk:
    """The splits of a tree so far, parents first, and the nodes whose rows are to be counted."""

    key: int
    steps: list[Step]
    active: dict[int, str]


def _walk(tree: GrownTree, active: set[str]) -> Walk:
    number = {p: i for i, p in enumerate(sorted(tree.nodes, key=lambda p: (len(p), p)))}
    steps = []
    for path, i in number.items():
        f, threshold = tree.nodes[path].feature, tree.nodes[path].threshold
        if f is not None:
            fill = tree.medians.get(f.feature) if f.category is None else 0.0
            steps.append(Step(i, f.source_column, threshold, f.category, fill is not None and fill <= threshold,
                              number[path + "L"], number[path + "R"]))
    return Walk(tree.key, steps, {number[p]: p for p in sorted(active)})


def _gain(candidates: DataFrame) -> DataFrame:
    """Adds the weighted Gini decrease to candidate rows with counts l0.., r0.. and weights w0.."""
    wl = [F.col(f"w{c}") * F.col(f"l{c}") for c in CLASSES]
    wr = [F.col(f"w{c}") * F.col(f"r{c}") for c in CLASSES]
    wn = [a + b for a, b in zip(wl, wr)]

    def sq_over(parts):
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        sq = parts[0] * parts[0]
        for p in parts[1:]:
            sq = sq + p * p
        return F.when(total > 0, sq / total).otherwise(F.lit(0.0))

    gain = sq_over(wl) + sq_over(wr) - sq_over(wn)
    return candidates.withColumn("gain", gain).withColumn("gain_key", F.round(F.col("gain"), 12))


def fit_trees(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    vocabulary: DataFrame,
    label: str = presets.LABEL_COLUMN,
    allowed: DataFrame | None = None,
    max_depth: int = presets.MAX_DEPTH,
    min_leaf: int = presets.MIN_SAMPLES_LEAF,
    balanced: bool = True,
    per_stretch: int = running.ROWS_PER_STRETCH,
) -> dict[int, GrownTree]:
    """Grows one tree per distinct ``_tree`` key of ``train``.

    ``train`` holds ``_tree`` (the key of a row's tree, or an array of keys for a
    row that several trees learn from), the label, the numeric features (not yet
    imputed) and the categorical columns.  Medians and balanced class
    weights are learned per tree from its own rows.  ``vocabulary`` gives
    feature positions (fit_vocabulary's columns); ``allowed`` optionally
    limits each tree to a set of feature names.  With ``balanced=False``
    every row weighs 1.  ``train`` is read twice, however deep the trees are: to count
    its classes and to pack its rows.  A node's distinct values are dealt
    out in stretches, of about ``per_stretch`` over all features.
    """
    spark = train.sparkSession
    numeric = list(numeric)
    categorical = list(categorical)

    if not isinstance(train.schema[TREE].dataType, ArrayType):
        train = train.withColumn(TREE, F.array(TREE))
    base = train.select(TREE, F.col(label).cast("int").alias(label), *(F.col(f).cast("double").alias(f) for f in numeric),
                        *categorical).where(F.col(label).isin(*CLASSES))
    sizes = base.groupBy(TREE).agg(*[F.count_if(F.col(label) == c).alias(f"n_{c}") for c in CLASSES])
    trees: dict[int, GrownTree] = {}
    for r in sizes.withColumn(TREE, F.explode(TREE)).groupBy(TREE).agg(*[F.sum(f"n_{c}").alias(f"n_{c}") for c in CLASSES]).collect():
        cls = {c: int(r[f"n_{c}"]) for c in CLASSES if r[f"n_{c}"]}
        n, kk = sum(cls.values()), len(cls)
        trees[r[TREE]] = GrownTree(r[TREE], {c: n / (kk * m) for c, m in cls.items()} if balanced else {c: 1.0 for c in cls}, {})
        trees[r[TREE]].nodes[""] = GrownNode("", 0, tuple(cls.get(c, 0) for c in CLASSES))

    blocks = materialize(_packed(base, list(trees), numeric, categorical, label), "tree-rows")
    # The roots' counts also give the medians, which stand for missing values from then on.
    roots = materialize(_added_up(_histogram(blocks, [_walk(t, {""}) for t in trees.values()], numeric, categorical, label)), "tree-values")
    values = roots.where((F.col("kind") == KIND_NUMERIC) & F.col("value").isNotNull())
    cuts = running.value_cuts(values.select(*(F.when(F.col("feature") == f, F.col("value")).alias(f) for f in numeric)), numeric, per_stretch)
    if numeric:
        counted = values.select(TREE, "feature", "value", sum(F.col(f"c{c}") for c in CLASSES).alias("n"))
        for r in running.quantiles_of_counts(counted, [TREE, "feature"], [0.5], cuts, F.col("feature")).collect():
            trees[r[TREE]].medians[r["feature"]] = r["quantiles"][0]
    medians = {(k, f): m for k, t in trees.items() for f, m in t.medians.items()}
    cases = " ".join(f"WHEN {TREE} = {int(k)} AND feature = {sql_string(f)} THEN {sql_double(m)}" for (k, f), m in medians.items())
    filled = F.expr(f"CASE WHEN kind = {KIND_NUMERIC} THEN coalesce(value, CASE {cases} END) END" if cases else "value")

    numeric_specs = {f: FeatureSpec(i, f, f) for i, f in enumerate(numeric)}
    restricted: list[int] = []
    if allowed is not None:
        allowed = allowed.select(F.col(TREE).cast("int").alias(TREE), "feature")
        restricted = [r[TREE] for r in allowed.select(TREE).distinct().collect()]
    vocab_ind = vocabulary.where(F.col("category").isNotNull()).select(
        "source_column", "category", "feature", "feature_pos")

    for depth in range(max_depth):
        active = {k: {p for p, n in t.nodes.items() if n.depth == depth and n.n_rows >= 2 * min_leaf and max(n.counts) < n.n_rows}
                  for k, t in trees.items()}
        if not any(active.values()):
            break
        walks = [_walk(trees[k], paths) for k, paths in active.items() if paths]
        counted = _histogram(blocks, walks, numeric, categorical, label) if depth else roots
        known = counted.withColumn("value", filled).where(F.col("value").isNotNull() | F.col("category").isNotNull())
        hist = _with_indicator_names(_added_up(known), vocab_ind)
        if restricted:
            marks = allowed.withColumn("_allowed", F.lit(True))
            hist = hist.join(marks, [TREE, "feature"], "left").where(
                ~F.col(TREE).isin(restricted) | F.col("_allowed").isNotNull()).drop("_allowed")
        nodes = [(k, p, *trees[k].nodes[p].counts, *(trees[k].weights.get(c, 0.0) for c in CLASSES)) for k, paths in active.items() for p in paths]
        for r in _best_splits(materialize(hist, "tree-histogram"), nodes, cuts, min_leaf).collect():
            t, path, best = trees[r[TREE]], r["_node"], r["b"]
            node = t.nodes[path]
            node.feature = (numeric_specs[best["feature"]] if best["category"] is None else
                            FeatureSpec(best["feature_pos"], best["feature"], best["source_column"], best["category"]))
            node.threshold = float(best["threshold"])
            for side in "lr":
                child = path + side.upper()
                t.nodes[child] = GrownNode(child, depth + 1, tuple(int(best[f"{side}{c}"]) for c in CLASSES))
    return trees


KIND_NUMERIC, KIND_CATEGORY = 1, 2


# Rows in a block, which a task counts at once: enough for most values to repeat, few enough for its memory.
ROWS_AT_ONCE = 400_000
_ITEM = [TREE, "_node", "kind", "feature_pos", "feature", "category", "value"]
_HISTOGRAM_SCHEMA = (f"{TREE} int, _node string, kind int, feature_pos int, feature string, category string, value double, "
                     + ", ".join(f"c{c} bigint" for c in CLASSES))


def _block(batches: Sequence[pa.RecordBatch], coded: Sequence[str]) -> pa.RecordBatch:
    """The rows as one binary value, each column in ``coded`` as its distinct values and small codes."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    for name in coded:
        column = rows.column(name).combine_chunks().dictionary_encode()
        size = next(t for t in (pa.int8(), pa.int16(), pa.int32()) if len(column.dictionary) < 2 ** (t.bit_width - 1))
        rows = rows.set_column(rows.column_names.index(name), name,
                               pa.DictionaryArray.from_arrays(column.indices.cast(size), column.dictionary))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_table(rows)
    return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])


def _packed(rows: DataFrame, keys: Sequence[int], numeric: Sequence[str], categorical: Sequence[str], label: str) -> DataFrame:
    """``rows`` in blocks of up to about ``ROWS_AT_ONCE``, with a flag for each tree that learns from a row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= ROWS_AT_ONCE:
                yield _block(held, [*numeric, *categorical])
                held, n = [], 0
        if n:
            yield _block(held, [*numeric, *categorical])

    members = [F.array_contains(TREE, int(k)).alias(f"_in_{k}") for k in keys]
    return rows.select(F.col(label).cast("tinyint").alias(label), *numeric, *categorical, *members).mapInArrow(pack, "block binary")


def _count_cells(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The groups of ``N_CLASSES`` cells that occur, and how often each of their cells does."""
    if size <= 4 * len(cells):
        counts = np.bincount(cells, minlength=size).reshape(-1, N_CLASSES)
        groups = counts.any(axis=1).nonzero()[0]
        return groups, counts[groups]
    found, n = np.unique(cells, return_counts=True)
    groups, at = np.unique(found // N_CLASSES, return_inverse=True)
    counts = np.zeros((len(groups), N_CLASSES), dtype=np.int64)
    counts[at, found % N_CLASSES] = n
    return groups, counts


def _class_counts(rows: pa.Table, walks: Sequence[Walk], numeric: Sequence[str], categorical: Sequence[str],
                  label: str) -> Iterator[pa.RecordBatch]:
    """Class counts of a block's ``rows`` per (tree, node, item), walking them down each tree."""
    labels = rows.column(label).to_numpy().astype(np.int64)
    columns = {}
    for name in (*numeric, *categorical):
        coded = rows.column(name).combine_chunks()
        columns[name] = coded.dictionary, coded.indices.fill_null(len(coded.dictionary)).to_numpy(zero_copy_only=False)
    for walk in walks:
        node = np.where(rows.column(f"_in_{walk.key}").to_numpy(), 0, -1).astype(np.int32)
        for step in walk.steps:
            here = np.flatnonzero(node == step.at)
            values, codes = columns[step.column]
            node[here] = np.where(step.goes_left(values)[codes[here]], step.left, step.right)
        place = np.full(max([0, *walk.active, *(s.right for s in walk.steps)]) + 2, -1)
        place[list(walk.active)] = range(len(walk.active))
        place = place[node]
        own = np.flatnonzero(place >= 0)
        if not len(own):
            continue
        paths, place, own_labels = pa.array(walk.active.values()), place[own], labels[own]
        for kind, names in ((KIND_NUMERIC, numeric), (KIND_CATEGORY, categorical)):
            for pos, name in enumerate(names):
                values, codes = columns[name]
                width = len(values) + 1
                groups, counts = _count_cells((place * width + codes[own]) * N_CLASSES + own_labels, len(paths) * width * N_CLASSES)
                n, code = len(groups), groups % width
                taken = values.take(pa.array(code, mask=code == len(values)))
                is_number = kind == KIND_NUMERIC
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, walk.key), pa.int32()), paths.take(pa.array(groups // width)),
                     pa.array(np.full(n, kind), pa.int32()), pa.array(np.full(n, pos if is_number else -1), pa.int32()),
                     pa.repeat(name, n), pa.nulls(n, pa.string()) if is_number else taken.cast(pa.string()),
                     taken if is_number else pa.nulls(n, pa.float64()), *map(pa.array, counts.T.copy())],
                    [*_ITEM, *(f"c{c}" for c in CLASSES)])


def _histogram(blocks: DataFrame, walks: Sequence[Walk], numeric: Sequence[str], categorical: Sequence[str], label: str) -> DataFrame:
    """Class counts per (tree, node, item), to be added up.

    Items are each (numeric feature, value) (kind 1; a null value counts the
    missing ones) and each (categorical column, category) (kind 2).  Every task
    counts its own rows, so a hot node or value costs no more than a rare one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                yield from _class_counts(pa.ipc.open_stream(block.as_buffer()).read_all(), walks, numeric, categorical, label)

    return blocks.mapInArrow(count, _HISTOGRAM_SCHEMA)


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ITEM).agg(*[F.sum(f"c{c}").alias(f"c{c}") for c in CLASSES])


def _numeric_candidates(hist: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Threshold candidates of numeric features with left/right class counts."""
    counts = [f"c{c}" for c in CLASSES]
    values = (hist.where(F.col("kind") == KIND_NUMERIC).select(TREE, "_node", "feature_pos", "feature", "value", *counts)
              .withColumn("stretch", running.stretch_of(F.col("value"), cuts, F.col("feature"))))
    cand = (running.running_sums(values, [TREE, "_node", "feature_pos"], "value", "stretch", counts)
            .where(F.col("next_value").isNotNull()).withColumnsRenamed({f"c{c}_upto": f"l{c}" for c in CLASSES}))
    mid = (F.col("value") + F.col("next_value")) / F.lit(2.0)
    # A midpoint that rounds up to the upper value falls back to the lower one.
    threshold = F.when((mid == F.col("next_value")) | F.isnan(mid) | (F.abs(mid) == F.lit(float("inf"))),
                       F.col("value")).otherwise(mid)
    return cand.select(
        TREE, "_node", F.col("feature_pos").cast("int"), "feature", F.lit(None).cast("string").alias("source_column"),
        F.lit(None).cast("string").alias("category"), threshold.alias("threshold"),
        *[F.col(f"l{c}").cast("long").alias(f"l{c}") for c in CLASSES],
        *[(F.col(f"c{c}_total") - F.col(f"l{c}")).cast("long").alias(f"r{c}") for c in CLASSES],
    )


def _category_candidates(hist: DataFrame, nodes: DataFrame) -> DataFrame:
    """Indicator candidates: the rows of one category (right) against the rest of the node (left)."""
    return hist.where(F.col("kind") == KIND_CATEGORY).join(nodes, [TREE, "_node"]).select(
        TREE, "_node", F.col("feature_pos").cast("int"), "feature", "source_column", "category",
        F.lit(0.5).alias("threshold"),
        *[(F.col(f"t{c}") - F.col(f"c{c}")).cast("long").alias(f"l{c}") for c in CLASSES],
        *[F.col(f"c{c}").cast("long").alias(f"r{c}") for c in CLASSES],
    )


def _with_indicator_names(hist: DataFrame, vocab: DataFrame) -> DataFrame:
    """Category rows get their indicator's name and position from the vocabulary.

    A left join keeps the other rows as they are, so the histogram is read
    in one branch.
    """
    v = vocab.select(F.col("source_column").alias("_src"), F.col("category").alias("_cat"),
                     F.col("feature").alias("_ind"), F.col("feature_pos").cast("int").alias("_pos"))
    is_cat = F.col("kind") == KIND_CATEGORY
    joined = hist.join(v, is_cat & (F.col("feature") == F.col("_src")) & (F.col("category") == F.col("_cat")), "left")
    return joined.where(~is_cat | F.col("_ind").isNotNull()).select(
        TREE, "_node", "kind",
        F.when(is_cat, F.col("_pos")).otherwise(F.col("feature_pos")).cast("int").alias("feature_pos"),
        F.when(is_cat, F.col("_ind")).otherwise(F.col("feature")).alias("feature"),
        F.when(is_cat, F.col("feature")).alias("source_column"),
        "category", "value", *[f"c{c}" for c in CLASSES],
    )


def _best_splits(hist: DataFrame, nodes: Sequence[tuple], cuts: Mapping[str, Sequence[float]], min_leaf: int) -> DataFrame:
    """(tree, node, best split) from a stored histogram; nodes without a candidate are missing.

    ``nodes`` has the tree, path, class counts and class weights of every active node.
    """
    counts, weights = [f"t{c}" for c in CLASSES], [f"w{c}" for c in CLASSES]
    values = ", ".join("({}, {}, {}, {}, {}, {}, {}, {})".format(k, sql_string(p), *n[:N_CLASSES], *map(sql_double, n[N_CLASSES:])) for k, p, *n in nodes)
    known = F.broadcast(hist.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t({', '.join([TREE, '_node', *counts, *weights])})"))
    candidates = _numeric_candidates(hist, cuts).unionByName(_category_candidates(hist, known.drop(*weights)))
    n_left = sum(F.col(f"l{c}") for c in CLASSES)
    n_right = sum(F.col(f"r{c}") for c in CLASSES)
    candidates = candidates.where((n_left >= min_leaf) & (n_right >= min_leaf))
    scored = _gain(candidates.join(known.drop(*counts), [TREE, "_node"]))
    # Largest rounded decrease, then lowest position, then lowest threshold.
    order = F.struct(F.col("gain_key"), -F.col("feature_pos"), -F.col("threshold"))
    pick = F.struct("feature_pos", "feature", "source_column", "category", "threshold", *(f"{s}{c}" for s in "lr" for c in CLASSES))
    return scored.groupBy(TREE, "_node").agg(F.max_by(pick, order).alias("b"))


def node_table(tree: GrownTree) -> list[tuple]:
    """(path, depth, feature, threshold, n_rows, cover, proba_0..2) per node."""
    out = []
    for p in sorted(tree.nodes, key=lambda s: (len(s), s)):
        n = tree.nodes[p]
        pr = tree.proba(n)
        out.append((p, n.depth, None if n.feature is None else n.feature.feature,
                    n.threshold, n.n_rows, tree.cover(n), *pr))
    return out


NODE_SCHEMA = ("path string, depth int, feature string, threshold double, n_rows bigint, cover double, "
               "proba_0 double, proba_1 double, proba_2 double")


def to_model(tree: GrownTree, model_id: int | None = None) -> TreeModel:
    """The grown tree as a node table for scoring and SHAP.

    Numeric features carry the tree's medians, so the model can score raw
    cleaned rows with missing values.
    """
    ids = {p: i for i, p in enumerate(sorted(tree.nodes, key=lambda s: (len(s), s)))}
    nodes: dict[int, TreeNode] = {}
    features: dict[str, FeatureSpec] = {}
    for p, i in ids.items():
        n = tree.nodes[p]
        split = n.feature is not None
        if split:
            f = n.feature
            if f.category is None:
                f = FeatureSpec(f.feature_pos, f.feature, f.source_column, None, tree.medians.get(f.feature))
            features[f.feature] = f
        nodes[i] = TreeNode(
            node_id=i, depth=n.depth, feature=n.feature.feature if split else None,
            threshold=n.threshold if split else None,
            left=ids[p + "L"] if split else None, right=ids[p + "R"] if split else None,
            n_rows=n.n_rows, cover=tree.cover(n), values=tree.proba(n), path=p,
        )
    return TreeModel(tree.key if model_id is None else model_id, nodes, features)
