"""Churn model: standardisation, stratified folds, class weights, random forest, bundles.

The model bundle is one Spark ML ``PipelineModel`` (scaler as a SQL stage,
vector assembler, forest) plus a small JSON manifest with the ordered
feature names and settings. Bundles are stored as immutable numbered
versions; a pointer file names the live one, and it moves only after a new
version is completely written.
"""

from __future__ import annotations

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_MODEL, FEATURES, ModelConfig
from churnwise.operators.evaluation import apply_threshold, binary_metrics, roc_auc
from churnwise.sources import storage

_Z = "__z_"


# ---------------------------------------------------------------- standardisation

def scaler_stats(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (one aggregation, one row back)."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    return {f: (row[f"m_{f}"] or 0.0, row[f"s_{f}"] or 0.0) for f in features}


def scaler_and_class_stats(
    df: DataFrame, features: list[str], label: str = "churn"
) -> tuple[dict[str, tuple[float, float]], dict[int, tuple[int, float]]]:
    """Scaler statistics over all rows and class counts with balanced weights, from one aggregation.

    A rollup over the label gives one row per class (its count) and a grand
    total row (mean and population std of each feature over all rows).
    Without rows there is neither: no class, and every statistic is 0.
    """
    aggs = [F.count(F.lit(1)).alias("__n"), F.grouping_id(label).alias("__gid")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    rows = df.rollup(label).agg(*aggs).collect()
    total = next((r.asDict() for r in rows if r["__gid"] == 1), {})
    stats = {f: (total.get(f"m_{f}") or 0.0, total.get(f"s_{f}") or 0.0) for f in features}
    counts = {r[label]: r["__n"] for r in rows if r["__gid"] == 0}
    n, k = sum(counts.values()), len(counts)
    return stats, {c: (cnt, n / (k * cnt)) for c, cnt in counts.items()}


def _sql_double(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def scaler_stage(stats: dict[str, tuple[float, float]], features: list[str], suffix_names: bool = True) -> SQLTransformer:
    """(x - mean) / std per feature, 0 for a constant feature, as a persistable SQL stage."""
    exprs = []
    for f in features:
        m, s = stats[f]
        out = f"{_Z}{f}" if suffix_names else f
        if s == 0 or not math.isfinite(s):
            exprs.append(f"CAST(0.0 AS DOUBLE) AS `{out}`")
        else:
            exprs.append(f"(CAST(`{f}` AS DOUBLE) - {_sql_double(m)}) / {_sql_double(s)} AS `{out}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def standardize(df: DataFrame, features: list[str] = list(FEATURES), keep: list[str] | None = None) -> DataFrame:
    """Each feature standardised to mean 0 and unit population std (constant → 0), under its own name."""
    keep = keep or []
    stats = scaler_stats(df, features)
    cols = []
    for f in features:
        m, s = stats[f]
        z = F.lit(0.0) if s == 0 else (F.col(f).cast("double") - F.lit(m)) / F.lit(s)
        cols.append(z.alias(f))
    first = [c for c in keep if c in df.columns and c != "churn"]
    last = ["churn"] if "churn" in keep and "churn" in df.columns else []
    return df.select(*first, *cols, *last)


# ---------------------------------------------------------------- folds and weights

def stratified_folds(df: DataFrame, k: int, seed: int, key: str = "userId", label: str = "churn", buckets: int = 256) -> DataFrame:
    """Shuffled folds, balanced within each class (sizes differ by at most 1).

    Rows are ordered inside each class by a seeded hash of the key; the global
    rank within the class comes from per-(class, hash bucket) counts (a few
    hundred rows, broadcast) plus a row number inside each bucket, so no task
    ever holds a whole class. fold = rank mod k.
    """
    h = F.xxhash64(F.lit(str(seed)), F.col(key))
    keyed = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)).cast("int"))
    # The order inside a class is (bucket, hash, key): a seeded shuffle.
    counts = keyed.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "__b", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy(label, "__b").orderBy("__h", key)
    ranked = keyed.join(F.broadcast(offsets), [label, "__b"]).withColumn(
        "__rank", F.col("__off") + F.row_number().over(within) - 1
    )
    return ranked.withColumn("fold", F.pmod(F.col("__rank"), F.lit(k)).cast("int")).drop("__h", "__b", "__off", "__rank")


def class_weights(df: DataFrame, label: str = "churn") -> dict[int, tuple[int, float]]:
    """{class: (rows, n / (k * rows))} from the given rows (one row per class comes back)."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: (cnt, n / (k * cnt)) for c, cnt in counts.items()}


def with_weights(df: DataFrame, weights: dict[int, tuple[int, float]], label: str = "churn") -> DataFrame:
    w = None
    for c, (_, wt) in weights.items():
        w = F.when(F.col(label) == F.lit(c), F.lit(wt)) if w is None else w.when(F.col(label) == F.lit(c), F.lit(wt))
    return df.withColumn("__weight", w.otherwise(F.lit(0.0)) if w is not None else F.lit(1.0))


# ---------------------------------------------------------------- bundle

@dataclass
class Bundle:
    """A fitted churn model: pipeline (scaler, assembler, forest) and its manifest."""

    pipeline: PipelineModel
    features: list[str]
    one_class: bool
    settings: dict
    path: str | None = None

    def forest(self):
        return None if self.one_class else self.pipeline.stages[-1]


def fit_tasks(rows: int, cfg: ModelConfig = DEFAULT_MODEL) -> int:
    """Tasks that the forest is fitted in: at least eight, and more as the rows grow."""
    return max(8, -(-rows // cfg.fit_rows_per_task))


def classifier(cfg: ModelConfig) -> RandomForestClassifier | GBTClassifier:
    """The untrained trees of a configuration."""
    shared = dict(
        featuresCol="__features",
        labelCol="__label",
        weightCol="__weight",
        maxDepth=cfg.max_depth,
        minInstancesPerNode=cfg.min_samples_leaf,
        maxBins=cfg.max_bins,
        seed=cfg.seed,
    )
    if cfg.model_type == "GradientBoosting":
        return GBTClassifier(maxIter=cfg.boosting_rounds, stepSize=cfg.boosting_step, **shared)
    return RandomForestClassifier(
        numTrees=cfg.n_estimators, featureSubsetStrategy=str(cfg.max_features), impurity="gini", bootstrap=True, **shared
    )


def fit_bundle(rows: DataFrame, features: list[str], cfg: ModelConfig = DEFAULT_MODEL, label: str = "churn") -> Bundle:
    """Fit scaler and class weights on ``rows``, then the forest (skipped when one class)."""
    stats, weights = scaler_and_class_stats(rows, features, label)
    scaler = scaler_stage(stats, features)
    assembler = VectorAssembler(inputCols=[f"{_Z}{f}" for f in features], outputCol="__features")
    settings = {k: v for k, v in asdict(cfg).items()}
    if len(weights) < 2:
        model = PipelineModel(stages=[scaler, assembler])
        return Bundle(model, list(features), True, settings)
    # A fixed layout makes the seeded forest reproducible: hash partitions by key, sorted rows.
    prepared = (
        with_weights(rows, weights, label)
        .withColumn("__label", F.col(label).cast("double"))
        .repartition(fit_tasks(sum(n for n, _ in weights.values()), cfg), *(["userId"] if "userId" in rows.columns else []))
        .sortWithinPartitions(*([c for c in ["userId"] if c in rows.columns] + list(features) + [label]))
    )
    # The forest reads its input several times (split candidates, bagging); keep the prepared rows.
    prepared = prepared.persist()
    try:
        model = Pipeline(stages=[scaler, assembler, classifier(cfg)]).fit(prepared)
    finally:
        prepared.unpersist()
    return Bundle(model, list(features), False, settings)


def predict_proba(bundle: Bundle, df: DataFrame, out: str = "churn_prob") -> DataFrame:
    """Probability of class 1 with the bundle's own scaler; 0 for a one-class model."""
    scored = bundle.pipeline.transform(df)
    if bundle.one_class:
        prob = F.lit(0.0)
    else:
        prob = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    extra = [c for c in scored.columns if c not in df.columns]
    return scored.withColumn(out, prob).drop(*extra)


def feature_importance(bundle: Bundle) -> list[tuple[str, float]]:
    """(feature, normalised Gini importance), largest first, ties by name."""
    if bundle.one_class:
        pairs = [(f, 0.0) for f in bundle.features]
    else:
        imp = bundle.forest().featureImportances.toArray()
        pairs = [(f, float(imp[i])) for i, f in enumerate(bundle.features)]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> str:
    """Write the pipeline, then the manifest last (its presence marks a complete bundle)."""
    bundle.pipeline.write().overwrite().save(f"{path}/pipeline")
    manifest = {"features": bundle.features, "one_class": bundle.one_class, "settings": bundle.settings,
                "saved_at": time.time()}
    storage.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))
    bundle.path = path
    return path


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    manifest = json.loads(storage.read_text(spark, f"{path}/manifest.json"))
    pipeline = PipelineModel.read().session(spark).load(f"{path}/pipeline")
    return Bundle(pipeline, manifest["features"], manifest["one_class"], manifest["settings"], path)


class ModelRegistry:
    """Numbered bundle versions under one folder and a pointer to the live one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in storage.list_dirs(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit() and storage.exists(
                self.spark, f"{self.root}/{name}/manifest.json"
            ):
                out.append(int(name[1:]))
        return sorted(out)

    def _new_path(self) -> str:
        taken = [int(n[1:]) for n in storage.list_dirs(self.spark, self.root) if n.startswith("v") and n[1:].isdigit()]
        return f"{self.root}/v{(max(taken) + 1 if taken else 1):06d}"

    def add(self, bundle: Bundle) -> str:
        """Store a bundle as a new version (never over an existing one); not live yet."""
        return save_bundle(self.spark, bundle, self._new_path())

    def live_path(self) -> str | None:
        text = storage.read_text(self.spark, f"{self.root}/_LIVE")
        return text.strip() if text else None

    def promote(self, path: str) -> None:
        """Make a completely written version live."""
        if not storage.exists(self.spark, f"{path}/manifest.json"):
            raise ValueError(f"not a complete bundle: {path}")
        storage.write_text(self.spark, f"{self.root}/_LIVE", path)

    def live(self) -> Bundle | None:
        path = self.live_path()
        return None if path is None else load_bundle(self.spark, path)


# ---------------------------------------------------------------- cross-validation

def cross_validate(users: DataFrame, features: list[str], cfg: ModelConfig = DEFAULT_MODEL, parallelism: int = 4):
    """Per-fold held-out metrics, the final bundle fitted on all rows, and the cached tables to release.

    Folds are fitted concurrently (independent Spark jobs on one cached table).
    """
    folded = stratified_folds(users, cfg.cv_folds, cfg.seed).persist()
    folded.count()

    def fit_all():
        return fit_bundle(folded.drop("fold"), features, cfg)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        final_future = pool.submit(fit_all)
        scored_parts = list(pool.map(lambda k: _materialize(score_fold(folded, k, features, cfg)), range(cfg.cv_folds)))
        final = final_future.result()
    scored = scored_parts[0]
    for p in scored_parts[1:]:
        scored = scored.unionByName(p)
    metrics = fold_metrics(scored, cfg.threshold)
    return metrics, final, [folded, *scored_parts]


def score_fold(folded: DataFrame, k: int, features: list[str], cfg: ModelConfig) -> DataFrame:
    """Scores of fold ``k`` under a model fitted on the others: ``userId, fold, churn, churn_prob``."""
    bundle = fit_bundle(folded.filter(F.col("fold") != k).drop("fold"), features, cfg)
    return predict_proba(bundle, folded.filter(F.col("fold") == k)).select("userId", "fold", "churn", "churn_prob")


def _materialize(df: DataFrame) -> DataFrame:
    """Held-out scores are small (one row per user of the fold); keep them cached."""
    df = df.persist()
    df.count()
    return df


def fold_metrics(scored: DataFrame, threshold: float) -> DataFrame:
    """fold, n_test, n_pos, accuracy, precision, recall, f1_score, roc_auc per fold."""
    preds = apply_threshold(scored, "churn_prob", threshold)
    base = binary_metrics(preds, "churn", "churn_pred", by=["fold"])
    auc = roc_auc(scored, "churn", "churn_prob", by=["fold"])
    return base.join(auc, "fold").select(
        F.col("fold").cast("int"),
        F.col("n").alias("n_test"),
        (F.col("tp") + F.col("fn")).alias("n_pos"),
        "accuracy",
        "precision",
        "recall",
        F.col("f1").alias("f1_score"),
        "roc_auc",
    )


def summarize_folds(metrics: DataFrame) -> DataFrame:
    """Mean of each metric over folds, and its population standard deviation as ``<metric>_std``;
    AUC over the folds where it is defined (null if none)."""
    names = ["accuracy", "roc_auc", "f1_score", "precision", "recall"]
    return metrics.agg(*(F.avg(m).alias(m) for m in names), *(F.stddev_pop(m).alias(f"{m}_std") for m in names))
