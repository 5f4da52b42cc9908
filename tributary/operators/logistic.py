"""Class-weighted multinomial logistic regression, for many folds at once.

Newton's method: each pass over the rows sums the loss, its gradient and its
curvature for every fit that is still moving, and the driver solves for the next
step.  Rows are sparse (numbers, an intercept and one indicator per category
column), and only sums leave a task.  The step also tells how far the loss still
lies above its least possible value, so a fit ends on that measured gap.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary import presets
from tributary.operators import running
from tributary.operators.features import values_long

FOLD = "fold"
TEST = -1  # the fold of rows that no fit learns from
_SCHEMA = "fit int, at int, value double"


@dataclass
class LogisticFit:
    """A fit on all training rows but those of the fold ``held_out`` (``TEST``: on all).

    Numbers count from their median, in units of their middle half's width, so a
    missing one is 0.  ``used`` marks the features in play, ``coefficients`` has a
    row per class after the first; the last two columns are the intercept and a
    place for missing categories.
    """

    held_out: int
    classes: list[int]
    weights: np.ndarray
    centers: np.ndarray
    scales: np.ndarray
    used: np.ndarray
    coefficients: np.ndarray
    loss: float = np.inf
    gap: float = np.inf
    step: np.ndarray | None = field(default=None, repr=False)

    def entries(self, numbers: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's features: their places and values."""
        n, size = len(numbers), len(self.used)
        with np.errstate(invalid="ignore"):
            near = (numbers - self.centers) / self.scales
        fixed = np.tile([*range(numbers.shape[1]), size - 2], (n, 1))
        at = np.concatenate([fixed, np.where(places < 0, size - 1, places)], axis=1)
        values = np.concatenate([np.nan_to_num(near, nan=0.0), np.ones((n, 1 + places.shape[1]))], axis=1)
        return at, values * self.used[at]

    def log_probabilities(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(at), len(self.classes)))
        for k, row in enumerate(self.coefficients, start=1):
            scores[:, k] = (row[at] * values).sum(axis=1)
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def encode(rows: DataFrame, vocabulary: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
           keep: Sequence[str]) -> DataFrame:
    """(keep, numbers, places): finite numbers or null, and each category's position in the vocabulary, else -1."""
    places = []
    for i, c in enumerate(categorical):
        known = vocabulary.where(F.col("source_column") == c).where("category is not null").select(
            F.col("category").alias(f"_c{i}"), F.col("feature_pos").alias(f"_p{i}"))
        rows = rows.join(known, F.col(c) == F.col(f"_c{i}"), "left")
        places.append(F.coalesce(f"_p{i}", F.lit(-1)).cast("int").alias(f"place_{c}"))
    numbers = [F.when(F.abs(F.col(f)) < float("inf"), F.col(f)).cast("double").alias(f) for f in numeric]
    return rows.select(*keep, *numbers, *places)


def _arrays(batch: pa.RecordBatch, numeric: Sequence[str], categorical: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    numbers = [batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in numeric]
    places = [batch.column(f"place_{c}").to_numpy(zero_copy_only=False).astype(int) for c in categorical]
    return np.stack(numbers, axis=1), np.stack(places, axis=1)


def _sums(fit: LogisticFit, at: np.ndarray, values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The loss, its gradient and its curvature over the rows, in one array."""
    size, n = len(fit.used), len(at)
    logs = fit.log_probabilities(at, values)
    probabilities, weight = np.exp(logs), fit.weights[labels]
    parts = [[-(weight * logs[np.arange(n), labels]).sum()]]
    others = range(1, len(fit.classes))
    for k in others:
        off = weight * (probabilities[:, k] - (labels == k))
        parts.append(np.bincount(at.ravel(), (values * off[:, None]).ravel(), size))
    for k in others:
        for other in range(k, len(fit.classes)):
            bend = weight * probabilities[:, k] * ((k == other) - probabilities[:, other])
            parts.append(_curvature(at, values, bend, len(fit.centers) + 1, size).ravel())
    return np.concatenate(parts)


def _curvature(at: np.ndarray, values: np.ndarray, bend: np.ndarray, n_fixed: int, size: int) -> np.ndarray:
    """The sum over the rows of ``bend`` times each pair of their features, every pair once.

    The first ``n_fixed`` features, numbers and intercept, are the same in every
    row, so their pairs are a matrix product; only categories are dealt out by place.
    """
    found = np.zeros((size, size))
    fixed, numbers = at[0, :n_fixed], values[:, :n_fixed]
    bent = numbers * bend[:, None]
    found[np.ix_(fixed, fixed)] = np.triu(numbers.T @ bent)
    for one in range(n_fixed, at.shape[1]):
        place, value = at[:, one], values[:, one]
        for i, row in enumerate(fixed):
            found[row] += np.bincount(place, bent[:, i] * value, size)
        found[np.diag_indices(size)] += np.bincount(place, bend * value * value, size)
        for two in range(one + 1, at.shape[1]):
            found += np.bincount(place * size + at[:, two], bend * value * values[:, two], size * size).reshape(size, size)
    return found


def _advance(fit: LogisticFit, sums: np.ndarray, total: float, enough: float) -> None:
    """Takes the next Newton step from the sums at the current coefficients, or half the last one if the loss rose."""
    size, n = len(fit.used), len(fit.classes) - 1
    loss = sums[0] / total
    if loss > fit.loss + 1e-12:
        fit.step /= 2
        fit.coefficients = fit.coefficients - fit.step
        return
    gradient = sums[1:1 + n * size] / total
    bends, curvature = sums[1 + n * size:].reshape(-1, size, size) / total, np.zeros((n, size, n, size))
    for bend, (k, other) in zip(bends, zip(*np.triu_indices(n))):
        curvature[k, :, other] = curvature[other, :, k] = bend + bend.T - np.diag(bend.diagonal())
    step = np.linalg.solve(curvature.reshape(n * size, -1) + 1e-9 * np.eye(n * size), -gradient)
    fit.loss, fit.gap = loss, float(-gradient @ step) / 2
    if fit.gap > enough:
        fit.step = step.reshape(n, size)
        fit.coefficients = fit.coefficients + fit.step


def fit_logistic(rows: DataFrame, n_features: int, numeric: Sequence[str], categorical: Sequence[str], folds: Sequence[int],
                 label: str = presets.LABEL_COLUMN, allowed: Sequence[int] | None = None, gap: float = 1e-4,
                 max_passes: int = 100) -> dict[int, LogisticFit]:
    """One fit per number in ``folds``, on the rows of all other folds but ``TEST``.

    ``rows`` are those of :func:`encode` with the label and fold; store them
    first, each pass reads them.  Medians, scales and balanced class weights
    are learned from a fit's own rows.  ``allowed`` limits the fits to some feature
    positions.  A fit ends when its weighted mean log loss lies an estimated
    ``gap`` above the least possible.  The curvature passes through the driver: it
    has up to (2 * n_features) ** 2 entries, but few that are not zero.
    """
    train = rows.where(F.col(FOLD) != TEST)
    counts: dict[int, dict[int, int]] = {}
    for r in train.groupBy(FOLD, label).count().collect():
        for k in folds:
            if k != r[FOLD]:
                own = counts.setdefault(k, {})
                own[r[label]] = own.get(r[label], 0) + r["count"]
    size = n_features + 2
    used = np.ones(size) if allowed is None else np.isin(np.arange(size), [*allowed, n_features])
    used = used.astype(float)
    used[-1] = 0
    fits = {}
    for k, own in counts.items():
        classes, weights = sorted(own), np.zeros(max(own) + 1)
        for i, c in enumerate(classes):
            weights[i] = sum(own.values()) / (len(own) * own[c])
        fits[k] = LogisticFit(k, classes, weights, np.full(len(numeric), np.nan), np.ones(len(numeric)), used, np.zeros((len(own) - 1, size)))
    others = F.explode(F.filter(F.array(*map(F.lit, folds)), lambda k: k != F.col(FOLD))).alias("fit")
    per_fit = values_long(train.select("*", others), numeric, ["fit"])
    for r in running.exact_quantiles(per_fit, ["fit", "feature"], [0.25, 0.5, 0.75], running.value_cuts(train, numeric), F.col("feature")).collect():
        low, middle, high = r["quantiles"]
        at = list(numeric).index(r["feature"])
        fits[r["fit"]].centers[at], fits[r["fit"]].scales[at] = middle, (high - low) or 1.0

    for _ in range(max_passes):
        moving = {k: f for k, f in fits.items() if f.gap > gap and len(f.classes) > 1}
        if not moving:
            break

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[int, np.ndarray] = {}
            for batch in batches:
                if not batch.num_rows:
                    continue
                numbers, places = _arrays(batch, numeric, categorical)
                fold, labels = batch.column(FOLD).to_numpy(), batch.column(label).to_numpy()
                for k, fit in moving.items():
                    own = fold != k
                    if own.any():
                        codes = np.searchsorted(fit.classes, labels[own])
                        found[k] = found.get(k, 0.0) + _sums(fit, *fit.entries(numbers[own], places[own]), codes)
            for k, total in found.items():
                at = total.nonzero()[0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), k), pa.int32()), pa.array(at, pa.int32()), pa.array(total[at])],
                                                 ["fit", "at", "value"])

        summed = train.mapInArrow(sums, _SCHEMA).groupBy("fit", "at").agg(F.sum("value").alias("value")).toArrow()
        which, at, value = (summed.column(c).to_numpy() for c in ("fit", "at", "value"))
        for k, fit in moving.items():
            n = len(fit.classes) - 1
            full = np.zeros(1 + n * size + n * (n + 1) // 2 * size * size)
            full[at[which == k]] = value[which == k]
            _advance(fit, full, float(sum(counts[k].values())), gap)
    return fits


def score(rows: DataFrame, fits: Mapping[int, LogisticFit], numeric: Sequence[str], categorical: Sequence[str],
          key: str = presets.SAMPLE_KEY, label: str = presets.LABEL_COLUMN) -> DataFrame:
    """Each row by the fit that never saw it: key, fold, ``y_true``, ``proba_0`` to ``proba_2``,
    ``y_pred`` (lowest code on ties) and ``y_pred_confidence``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, places = _arrays(batch, numeric, categorical)
            fold, found = batch.column(FOLD).to_numpy(), np.zeros((batch.num_rows, 3))
            for k, fit in fits.items():
                own = (fold == k).nonzero()[0]
                found[np.ix_(own, fit.classes)] = np.exp(fit.log_probabilities(*fit.entries(numbers[own], places[own])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column(FOLD), batch.column(label), *map(pa.array, found.T.copy()),
                 pa.array(found.argmax(axis=1), pa.int32()), pa.array(found.max(axis=1))],
                [key, FOLD, "y_true", "proba_0", "proba_1", "proba_2", "y_pred", "y_pred_confidence"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.where(F.col(FOLD).isin(list(fits))).mapInArrow(
        run, f"{key} {kind}, {FOLD} int, y_true int, proba_0 double, proba_1 double, proba_2 double, y_pred int, y_pred_confidence double")


def shap_sums(rows: DataFrame, fit: LogisticFit, vocabulary: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
              target: int) -> DataFrame:
    """(feature, sum_abs_shap, n_rows) of a fit over its training rows.

    A linear model's Shapley value is the coefficient times the feature's
    deviation from its mean, in log odds of ``target`` against the mean class.
    """
    table = np.vstack([np.zeros(len(fit.used)), fit.coefficients])
    slope = (table[fit.classes.index(target)] - table.mean(axis=0)) * fit.used
    rows = rows.where(~F.col(FOLD).isin(TEST, fit.held_out))
    known = [i for i in range(len(numeric)) if not np.isnan(fit.centers[i])]
    filled = [F.coalesce((F.col(numeric[i]) - float(fit.centers[i])) / float(fit.scales[i]), F.lit(0.0)) for i in known]
    means = rows.agg(F.count("*"), *map(F.avg, filled)).first()
    apart = rows.agg(*(F.sum(F.abs(x - F.lit(m))) for x, m in zip(filled, means[1:]))).first() if known else ()
    spread = {i: a for i, a in zip(known, apart)}
    for c in categorical:  # an indicator that is 1 in n of N rows lies 2 n (N - n) / N from its mean, in sum
        for r in rows.where(F.col(f"place_{c}") >= 0).groupBy(f"place_{c}").count().collect():
            spread[r[0]] = 2 * r["count"] * (means[0] - r["count"]) / means[0]
    sums = rows.sparkSession.createDataFrame(
        [(i, float(abs(slope[i]) * s), means[0]) for i, s in spread.items()], "feature_pos int, sum_abs_shap double, n_rows long")
    return vocabulary.join(F.broadcast(sums), "feature_pos").select("feature", "sum_abs_shap", "n_rows")
