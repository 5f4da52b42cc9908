"""Training and grading several kinds of model on the same split and folds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import presets
from tributary.operators import logistic, metrics, shap
from tributary.plans.model_jobs import VARIANTS, ModellingStudy
from tributary.session import materialize

METRICS = ("f1_weighted", "balanced_accuracy", "precision_weighted", "recall_weighted", "log_loss")


class Candidate(Protocol):
    """A kind of model in a study.  Variant ``full`` uses all features, ``reduced`` those that ``importance`` keeps."""

    importance: DataFrame

    def test_predictions(self, variant: str) -> DataFrame: ...

    def fold_metrics(self, variant: str) -> DataFrame: ...


class TreeCandidate:
    """The study's decision tree."""

    def __init__(self, study: ModellingStudy):
        self.study = study

    @property
    def importance(self) -> DataFrame:
        return self.study.importance

    def test_predictions(self, variant: str) -> DataFrame:
        return self.study.predictions(self.study.models(variant)[self.study.FINAL[variant]])

    def fold_metrics(self, variant: str) -> DataFrame:
        return self.study.cross_validation((variant,)).drop("variant")


class LogisticCandidate:
    """Multinomial logistic regression on the same features."""

    columns = list(presets.NUMERIC_FEATURES), list(presets.CATEGORICAL_FEATURES)

    def __init__(self, study: ModellingStudy):
        self.study = study
        self._scored: dict[str, DataFrame] = {}

    @cached_property
    def rows(self) -> DataFrame:
        """All samples, encoded once; test rows have a fold of their own."""
        test = self.study.test.withColumn(logistic.FOLD, F.lit(logistic.TEST))
        keep = [presets.SAMPLE_KEY, presets.LABEL_COLUMN, logistic.FOLD]
        return materialize(logistic.encode(self.study.folds.unionByName(test), self.study.vocabulary, *self.columns, keep), "encoded-samples")

    def fit(self, allowed: list[int] | None = None) -> dict[int, logistic.LogisticFit]:
        folds = [logistic.TEST, *range(self.study.n_folds)]
        return logistic.fit_logistic(self.rows, self.study.vocabulary.count(), *self.columns, folds, allowed=allowed)

    @cached_property
    def full(self) -> dict[int, logistic.LogisticFit]:
        return self.fit()

    @cached_property
    def importance(self) -> DataFrame:
        final = self.full[logistic.TEST]
        target = 2 if 2 in final.classes else final.classes[-1]
        sums = logistic.shap_sums(self.rows, final, self.study.vocabulary, *self.columns, target)
        ranked = shap.prune(shap.shap_importance(sums, self.study.vocabulary, keys=()), keys=())
        return materialize(ranked.select("feature", "feature_pos", "mean_abs_shap", "rank", "kept"), "logistic-importance")

    def scored(self, variant: str) -> DataFrame:
        if variant not in self._scored:
            fits = self.full if variant == "full" else self.fit([r[0] for r in self.importance.where("kept").select("feature_pos").collect()])
            self._scored[variant] = materialize(logistic.score(self.rows, fits, *self.columns), "logistic-scores")
        return self._scored[variant]

    def test_predictions(self, variant: str) -> DataFrame:
        return self.scored(variant).where(F.col(logistic.FOLD) == logistic.TEST).drop(logistic.FOLD)

    def fold_metrics(self, variant: str) -> DataFrame:
        held_out = self.scored(variant).where(F.col(logistic.FOLD) != logistic.TEST)
        return metrics.metric_long(metrics.all_metrics(held_out, [logistic.FOLD]), [logistic.FOLD])


CANDIDATES: dict[str, Callable[[ModellingStudy], Candidate]] = {
    "decision_tree": TreeCandidate,
    "logistic_regression": LogisticCandidate,
}


def evaluate_models(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                    candidates: Mapping[str, Callable[[ModellingStudy], Candidate]] = CANDIDATES) -> DataFrame:
    """Which kind of model grades water best: each named candidate on the same test rows and folds.

    Returns (model_name, metric, test_value, cv_mean, cv_std) of the full
    variants.  Predictions, reports and importances of both variants are written
    to the run's folder under the model's name.  Add a model by its name in
    ``candidates``.
    """
    study = ModellingStudy(spark, base_dir, output_dir)
    results = []
    for name, start in candidates.items():
        model = start(study)
        for variant in VARIANTS:
            scored = study.write_predictions(model.test_predictions(variant), variant, name)
            study.test_reports(scored, variant, full=variant == "full", model_name=name)
            folds = study.report(f"{name}/cross_validation_{variant}", model.fold_metrics(variant))
            if variant == "full":
                test = metrics.metric_long(metrics.all_metrics(scored.withColumn("model_name", F.lit(name)), ["model_name"]), ["model_name"])
                summary = metrics.cv_summary(folds, []).select("metric", F.col("mean").alias("cv_mean"), F.col("std").alias("cv_std"))
                results.append(test.withColumnRenamed("value", "test_value").join(F.broadcast(summary), "metric"))  # a row per metric
        study.report(f"{name}/shap_importance", model.importance)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.where(F.col("metric").isin(*METRICS)).select("model_name", "metric", "test_value", "cv_mean", "cv_std")
