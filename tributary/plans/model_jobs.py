"""Modelling jobs: stratified splits, tree training, cross-validation,
explanation-based pruning, the reduced model and the full study.

:class:`ModellingStudy` holds the steps of one study run and computes each
at most once: the cleaned table and the folds are written to the
run's folder, the trees are small node tables on the driver, and every
report is a table written under ``<run>/reports``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import presets
from tributary.operators import explore, features, metrics, sampling, shap
from tributary.operators.tree_training import NODE_SCHEMA, TREE, fit_trees, node_table, to_model
from tributary.operators.trees import TreeModel, score_keyed
from tributary.plans.sample_jobs import cleaned_current
from tributary.session import materialize, run_dir
from tributary.sources import sinks

LABEL = presets.LABEL_COLUMN
VARIANTS = ("full", "reduced")
PREDICTION_COLUMNS = [presets.SAMPLE_KEY, "y_true", "proba_0", "proba_1", "proba_2", "y_pred", "y_pred_confidence"]


def _value(name: str):
    return F.col(name)


class ModellingStudy:
    """One run of the study over the current samples of ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, output_dir: str | None = None,
                 seed: int = presets.SEED, n_folds: int = presets.N_FOLDS):
        self.spark = spark
        self.base_dir = base_dir
        self.out = output_dir or run_dir(spark, "study")
        self.seed = seed
        self.n_folds = n_folds

    # -- data --------------------------------------------------------------
    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned, labelled current samples, written to ``<run>/cleaned``."""
        path = f"{self.out}/cleaned"
        sinks.write_table(cleaned_current(self.spark, self.base_dir), path)
        return self.spark.read.parquet(path)

    @cached_property
    def split(self) -> DataFrame:
        return sampling.stratified_split(self.cleaned, presets.TEST_SIZE, self.seed)

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")

    @cached_property
    def folds(self) -> DataFrame:
        return materialize(sampling.stratified_folds(self.train, self.n_folds, self.seed), "study_folds")

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Features learned from the training rows."""
        return materialize(features.fit_vocabulary(self.train), "study_vocabulary")

    @cached_property
    def train_classes(self) -> list[int]:
        return sorted(int(r[0]) for r in self.train.select(LABEL).distinct().collect())

    # -- trees -------------------------------------------------------------
    # Tree keys: the final tree of a variant and its fold trees train together,
    # so they share every level's queries.
    FINAL = {"full": 1000, "reduced": 1001}

    def fold_key(self, variant: str, fold: int) -> int:
        return (0 if variant == "full" else 100) + fold

    def _training_rows(self, variant: str) -> DataFrame:
        """The training rows, each for the final tree and for every fold that does not hold it out."""
        keys = F.array(F.lit(self.FINAL[variant]),
                       *[F.when(F.col("fold") != f, F.lit(self.fold_key(variant, f))) for f in range(self.n_folds)])
        return self.folds.withColumn(TREE, F.filter(keys, lambda x: x.isNotNull())).drop("fold")

    def _fit(self, rows: DataFrame, allowed: DataFrame | None = None) -> dict[int, TreeModel]:
        grown = fit_trees(rows, presets.NUMERIC_FEATURES, presets.CATEGORICAL_FEATURES, self.vocabulary,
                          allowed=allowed)
        return {k: to_model(t) for k, t in grown.items()}

    @cached_property
    def full_models(self) -> dict[int, TreeModel]:
        return self._fit(self._training_rows("full"))

    @cached_property
    def reduced_models(self) -> dict[int, TreeModel]:
        keys = [self.FINAL["reduced"]] + [self.fold_key("reduced", f) for f in range(self.n_folds)]
        return self._fit(self._training_rows("reduced"), allowed=self._reduced_pairs(keys))

    def models(self, variant: str) -> dict[int, TreeModel]:
        return self.full_models if variant == "full" else self.reduced_models

    @cached_property
    def full_tree(self) -> TreeModel:
        """The final full tree: from the cross-validation's trees if they are grown, else grown alone."""
        key = self.FINAL["full"]
        if "full_models" in self.__dict__:
            return self.full_models[key]
        return self._fit(self.train.withColumn(TREE, F.lit(key)))[key]

    @property
    def reduced_tree(self) -> TreeModel:
        return self.reduced_models[self.FINAL["reduced"]]

    @cached_property
    def importance(self) -> DataFrame:
        """Mean |SHAP| of every vocabulary feature over the training rows, ranked, with ``kept``."""
        cls = 2 if 2 in self.train_classes else 1
        sums = shap.tree_shap_sums(self.train, [self.full_tree], class_index=cls, value_of=_value)
        imp = shap.shap_importance(sums.drop("model_id"), self.vocabulary, keys=())
        return materialize(shap.prune(imp, keys=()).select("feature", "feature_pos", "mean_abs_shap", "rank", "kept"),
                           "study_importance")

    def _reduced_pairs(self, tree_keys: list[int]) -> DataFrame:
        """(tree key, kept feature) for each reduced tree: keys times the kept list."""
        kept = self.importance.where(F.col("kept")).select("feature")
        return kept.select(F.explode(F.array(*[F.lit(k) for k in tree_keys])).alias(TREE), "feature")

    # -- scoring and reports -----------------------------------------------
    def predictions(self, tree: TreeModel) -> DataFrame:
        rows = self.test.withColumn(TREE, F.lit(tree.model_id))
        scored = score_keyed(rows, {tree.model_id: tree}, TREE, value_of=_value, keep=[presets.SAMPLE_KEY, LABEL])
        return scored.withColumnRenamed(LABEL, "y_true").select(*PREDICTION_COLUMNS)

    def write_predictions(self, scored: DataFrame, variant: str, model_name: str = presets.MODEL_NAME) -> DataFrame:
        rows = scored.select(F.lit(model_name).alias("model_name"), F.lit(variant).alias("variant"),
                             *PREDICTION_COLUMNS)
        sinks.overwrite_partitions(rows, f"{self.out}/predictions", ["model_name", "variant"])
        path = f"{self.out}/predictions/model_name={model_name}/variant={variant}"
        return self.spark.read.parquet(path).select(*[F.col(c).cast(t) for c, t in scored.dtypes])

    def report(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.out}/reports/{name}"
        sinks.write_table(df, path)
        return self.spark.read.parquet(path)

    def test_reports(self, scored: DataFrame, variant: str, full: bool, model_name: str | None = None) -> None:
        """Writes the reports on test rows, in a folder of their own for a named model."""
        rows = scored.withColumn("variant", F.lit(variant))
        keys, folder = ["variant"], f"{model_name}/" if model_name else ""
        self.report(f"{folder}test_metrics_{variant}", metrics.all_metrics(rows, keys))
        self.report(f"{folder}classification_report_{variant}", metrics.classification_report(rows, keys))
        self.report(f"{folder}calibration_{variant}", metrics.calibration_table(rows, keys))
        if full:
            self.report(f"{folder}confidence_histogram_{variant}", metrics.confidence_histogram(rows, keys))
            self.report(f"{folder}confusion_matrix_{variant}", metrics.confusion_matrix(rows, keys))

    # -- cross-validation --------------------------------------------------
    def cross_validation(self, variants: tuple[str, ...] = VARIANTS) -> DataFrame:
        """(variant, fold, metric, value) on held-out folds, every step refit per fold."""
        models: dict[int, TreeModel] = {}
        names = []
        for v in variants:
            for f in range(self.n_folds):
                key = self.fold_key(v, f)
                models[key] = self.models(v)[key]
                names.append((key, v, f))
        held_key = F.array(*[F.when(F.col("fold") == f, F.lit(key)) for key, v, f in names])
        held = self.folds.withColumn(TREE, F.explode(F.filter(held_key, lambda x: x.isNotNull())))
        scored = score_keyed(held, models, TREE, value_of=_value, keep=[presets.SAMPLE_KEY, LABEL])
        labels = self.spark.createDataFrame(names, f"{TREE} int, variant string, fold int")
        # One row per fold tree: a bounded broadcast.
        scored = scored.withColumnRenamed(LABEL, "y_true").join(F.broadcast(labels), TREE)
        # The metrics read the scores several times.
        per_fold = metrics.all_metrics(materialize(scored.drop(TREE), "held-out-scores"), ["variant", "fold"])
        return metrics.metric_long(per_fold, ["variant", "fold"])

    def cv_report(self, variants: tuple[str, ...] = VARIANTS) -> DataFrame:
        long = self.report("cross_validation", self.cross_validation(variants))
        self.report("cross_validation_summary", metrics.cv_summary(long, ["variant"]))
        return long


# -- jobs ------------------------------------------------------------------

def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 split of the current samples with exact per-class proportions."""
    cleaned = cleaned_current(spark, base_dir).select(presets.SAMPLE_KEY, LABEL)
    return sampling.stratified_split(cleaned).select(presets.SAMPLE_KEY, LABEL, "split")


def stratified_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five stratified folds of the training samples."""
    cleaned = cleaned_current(spark, base_dir).select(presets.SAMPLE_KEY, LABEL)
    split = materialize(sampling.stratified_split(cleaned), "kfold_split")
    train = split.where(F.col("split") == "train").drop("split")
    return sampling.stratified_folds(train).select(presets.SAMPLE_KEY, LABEL, "fold")


def fit_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class-weighted CART tree grown on all current samples, as a node table."""
    cleaned = materialize(cleaned_current(spark, base_dir), "fit_tree_rows")
    vocab = materialize(features.fit_vocabulary(cleaned), "fit_tree_vocabulary")
    grown = fit_trees(cleaned.withColumn(TREE, F.lit(0)), presets.NUMERIC_FEATURES,
                      presets.CATEGORICAL_FEATURES, vocab)
    return spark.createDataFrame(node_table(grown[0]), NODE_SCHEMA)


def train_and_evaluate_tree(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                            study: ModellingStudy | None = None) -> DataFrame:
    """The modelling run: cleaned table, cross-validation, full tree, test
    predictions and reports, then explanation, pruning and the reduced tree.

    Returns the full tree's test predictions.
    """
    st = study or ModellingStudy(spark, base_dir, output_dir)
    st.cleaned
    st.cv_report()
    scored = st.write_predictions(st.predictions(st.full_tree), "full")
    st.test_reports(scored, "full", full=True)
    explain_and_prune_features(spark, base_dir, study=st)
    retrain_reduced_tree(spark, base_dir, study=st, with_cv=False)
    return scored


def cross_validate_tree(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validation of the full and the reduced tree on the training rows."""
    return ModellingStudy(spark, base_dir, output_dir).cv_report()


def explain_and_prune_features(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                               study: ModellingStudy | None = None) -> DataFrame:
    """Mean |SHAP| of each feature on the training rows, its rank and whether it is kept.

    Writes the importance table in rank order.
    """
    st = study or ModellingStudy(spark, base_dir, output_dir)
    path = f"{st.out}/reports/shap_importance"
    sinks.write_table(st.importance.orderBy("rank").coalesce(1), path)
    return spark.read.parquet(path)


def retrain_reduced_tree(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                         study: ModellingStudy | None = None, with_cv: bool = True) -> DataFrame:
    """The tree refit on the kept features: test predictions, with its reports."""
    st = study or ModellingStudy(spark, base_dir, output_dir)
    if with_cv:
        st.cv_report(("reduced",))
    scored = st.write_predictions(st.predictions(st.reduced_tree), "reduced")
    st.test_reports(scored, "reduced", full=False)
    return scored


EXPLORATION_TABLES = ("class_distribution", "box_stats", "class_share_by_body_type", "pair_density",
                      "class_density", "correlation_matrix", "scatter_points", "class_share_by_state")


def explore_cleaned(spark: SparkSession, cleaned_path: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Reads a cleaned table back and writes the numbers behind the seven charts.

    Returns (chart, table, path, n_rows) for the tables written.  Stops with
    FileNotFoundError when the cleaned table is missing.
    """
    from tributary.sources.tables import read_cleaned

    cleaned = read_cleaned(spark, cleaned_path, fmt)
    tables = {
        "class_distribution": explore.class_distribution(cleaned),
        "box_stats": explore.box_stats(cleaned),
        "class_share_by_body_type": explore.class_share_by_category(cleaned, "water_body_type"),
        "pair_density": explore.pair_density(cleaned),
        "class_density": explore.class_density(cleaned),
        "correlation_matrix": explore.correlation_matrix(cleaned),
        "scatter_points": explore.scatter_points(cleaned),
        "class_share_by_state": explore.class_share_by_category(cleaned, "state_name"),
    }
    chart = {"class_distribution": 1, "box_stats": 2, "class_share_by_body_type": 3, "pair_density": 4,
             "class_density": 4, "correlation_matrix": 5, "scatter_points": 6, "class_share_by_state": 7}
    rows = []
    for name, df in tables.items():
        path = f"{output_dir}/{name}"
        sinks.write_table(df, path)
        rows.append((chart[name], name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "chart int, table string, path string, n_rows bigint")


def explore_cleaned_samples(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleans the current samples, writes them, reads them back and explores them."""
    out = output_dir or run_dir(spark, "exploration")
    sinks.write_table(cleaned_current(spark, base_dir), f"{out}/cleaned")
    return explore_cleaned(spark, f"{out}/cleaned", f"{out}/charts")


def run_full_study(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The modelling run, then exploration of the cleaned table it wrote.

    Returns the test metrics of the full and the reduced tree.
    """
    st = ModellingStudy(spark, base_dir, output_dir)
    train_and_evaluate_tree(spark, base_dir, study=st)
    explore_cleaned(spark, f"{st.out}/cleaned", f"{st.out}/exploration")
    full = spark.read.parquet(f"{st.out}/reports/test_metrics_full")
    reduced = spark.read.parquet(f"{st.out}/reports/test_metrics_reduced")
    return full.unionByName(reduced)


def linear_shap(spark: SparkSession, base_dir: str, target_class: int = 2) -> DataFrame:
    """SHAP values of a class-weighted multinomial logistic regression.

    The model (MLlib) is fit on the imputed numeric features of all current
    samples; a linear model's SHAP value is its coefficient for the target
    class times the feature's deviation from its mean, in log-odds.
    Returns (sample_id, feature, shap).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    cleaned = materialize(cleaned_current(spark, base_dir), "linear_rows")
    med = features.medians_dict(features.feature_medians(cleaned))
    used = [f for f in presets.NUMERIC_FEATURES if f in med]
    imputed = features.impute(cleaned, med, used, keep=[LABEL])
    weights = features.class_weights(cleaned).select(LABEL, "weight")
    # One row per class: a bounded broadcast.
    rows = VectorAssembler(inputCols=used, outputCol="features").transform(imputed.join(F.broadcast(weights), LABEL))
    model = LogisticRegression(family="multinomial", labelCol=LABEL, weightCol="weight", maxIter=200).fit(rows)
    coef = model.coefficientMatrix.toArray()
    row = target_class if target_class < coef.shape[0] else coef.shape[0] - 1
    means = imputed.agg(*[F.avg(f).alias(f) for f in used]).first().asDict()
    return shap.linear_shap(imputed, {f: float(coef[row, i]) for i, f in enumerate(used)}, means)
