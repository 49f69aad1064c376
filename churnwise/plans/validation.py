"""Queries that judge the churn model in time order and choose its settings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_MODEL, FEATURE_GROUPS, FEATURES, ModelConfig
from churnwise.functions.columns import US_PER_DAY, instant_from_us
from churnwise.operators import features, training
from churnwise.operators.evaluation import apply_threshold, binary_metrics, roc_auc
from churnwise.plans import model, stages
from churnwise.plans.activity import discovery_and_offer_features
from churnwise.plans.user_features import WEEKLY_SNAPSHOTS
from churnwise.session import ensure_utc, written_once

#: Models that are fitted at the same time.
PARALLEL_FITS = 4
#: Depths and leaf sizes of the forests that a search compares, and the one boosted model.
CANDIDATES = [
    *(replace(DEFAULT_MODEL, max_depth=depth, min_samples_leaf=leaf) for depth in (3, 5, 8) for leaf in (5, 20)),
    replace(DEFAULT_MODEL, model_type="GradientBoosting", max_depth=5, min_samples_leaf=5),
]


def silent_users(events: DataFrame, snaps_us: list[int], days: int = 7) -> DataFrame:
    """User features at each snapshot with ``silent``: 1 for users without an event in the ``days`` after it.

    Later events change nothing, so a snapshot can be labelled as soon as these days are over.
    """
    at = F.col("ts") * 1000
    follows = F.filter(F.array(*map(F.lit, snaps_us)), lambda s: (at > s) & (at <= s + days * US_PER_DAY))
    active = events.filter(F.col("ts").isNotNull()).select("userId", F.explode(follows).alias("s")).distinct()
    active = active.select("userId", instant_from_us("s").alias("snapshot"), F.lit(0).alias("silent"))
    users = features.user_features_at_snapshots(events, snaps_us).drop("churn")
    return users.join(active, ["snapshot", "userId"], "left").na.fill(1, ["silent"])


def walk_forward(users: DataFrame, snapshots: list, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """For each snapshot but the first: how a model fitted on the one before predicts its ``silent`` users.

    Columns ``snapshot, n_train, n_test, n_silent, roc_auc, precision, recall``. A snapshot without users
    has zeros, and without training users every probability is 0.
    """
    at = lambda snapshot: users.filter(F.col("snapshot") == F.lit(snapshot))
    sizes = {r["snapshot"]: r["count"] for r in users.groupBy(F.unix_seconds("snapshot").alias("snapshot")).count().collect()}
    size = lambda snapshot: sizes.get(int(snapshot.timestamp()), 0)

    def scored(pair) -> DataFrame:
        before, now = pair
        test = at(now)
        if size(before):
            test = training.predict_proba(training.fit_bundle(at(before).drop("snapshot"), list(FEATURES), cfg, "silent"), test)
        else:
            test = test.withColumn("churn_prob", F.lit(0.0))
        return test.select("snapshot", "silent", "churn_prob")

    pairs = list(zip(snapshots, snapshots[1:]))
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        first, *others = pool.map(scored, pairs)
    for rows in others:
        first = first.unionByName(rows)
    scores = written_once(first)
    rates = binary_metrics(apply_threshold(scores, "churn_prob", cfg.threshold), "silent", "churn_pred", by=["snapshot"])
    auc = roc_auc(scores, "silent", "churn_prob", by=["snapshot"]).select("snapshot", "roc_auc")
    frame = users.sparkSession.createDataFrame([(now, size(before), size(now)) for before, now in pairs], "snapshot TIMESTAMP, n_train BIGINT, n_test BIGINT")
    rates = rates.select("snapshot", (F.col("tp") + F.col("fn")).alias("n_silent"), "precision", "recall")
    joined = frame.join(rates, "snapshot", "left").join(auc, "snapshot", "left").na.fill(0, ["n_silent", "precision", "recall"])
    return joined.select("snapshot", "n_train", "n_test", "n_silent", "roc_auc", "precision", "recall")


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models trained on one week's users and judged on who falls silent in the week after."""
    ensure_utc(spark)
    snaps_us = [int(snapshot.timestamp()) * 1_000_000 for snapshot in WEEKLY_SNAPSHOTS]
    return walk_forward(written_once(silent_users(stages.clean_events(spark, data_dir), snaps_us)), WEEKLY_SNAPSHOTS)


def threshold_table(scores: DataFrame, steps: int = 100) -> DataFrame:
    """What each cut-off 0, 1 / ``steps``, ... below 1 catches and misses, given ``churn`` and ``churn_prob``.

    Columns ``threshold, tp, fp, tn, fn, precision, recall, f1_score, best``; a user counts as churned above
    the cut-off, and the best one has the highest F1 (the lowest of equals). Users are counted once, by how
    many cut-offs lie below their probability.
    """
    below = F.size(F.filter(F.array(*(F.lit(k / steps) for k in range(steps))), lambda t: t < F.col("churn_prob")))
    counts = scores.groupBy(below.cast("long").alias("id")).agg(F.count_if(F.col("churn") == 1).alias("pos"), F.count_if(F.col("churn") == 0).alias("neg"))
    # one row for each cut-off
    frame = scores.sparkSession.range(steps + 1).join(counts, "id", "left").na.fill(0)
    above, all_rows = Window.orderBy(F.desc("id")), Window.partitionBy()
    sums = frame.select("id", *(F.sum(c).over(w).alias(n) for c, w, n in (("pos", above, "tp"), ("neg", above, "fp"), ("pos", all_rows, "p"), ("neg", all_rows, "n"))))
    rate = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    tp, fp, p = F.col("tp"), F.col("fp"), F.col("p")
    rates = sums.filter("id > 0").select(
        ((F.col("id") - 1) / F.lit(float(steps))).alias("threshold"), "tp", "fp", (F.col("n") - fp).alias("tn"), (p - tp).alias("fn"),
        rate(tp, tp + fp).alias("precision"), rate(tp, p).alias("recall"), rate(2 * tp, tp + fp + p).alias("f1_score"),
    )
    return rates.withColumn("best", F.row_number().over(Window.orderBy(F.desc("f1_score"), "threshold")) == 1)


def choose_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-offs from 0 to 0.99 judged on the held-out scores of the latest training run."""
    return threshold_table(spark.read.parquet(f"{model.trained_bundle(spark, data_dir).path}/held_out_scores"))


def audit_features(users: DataFrame, names: list[str]) -> DataFrame:
    """For each feature its range, an earlier feature that it merely copies, and how well it alone tells churned users.

    Columns ``feature, n_zero, min_value, max_value, mean_value, constant, same_as, roc_auc``.
    """
    values = users.select("churn", *(F.col(f).cast("double").alias(f) for f in names))
    pairs = [(a, b) for k, b in enumerate(names) for a in names[:k]]
    same = values.agg(*(F.bool_and(F.col(a).eqNullSafe(F.col(b))).alias(f"{a}={b}") for a, b in pairs)).first()
    copies = [(b, next((a for a in names[:k] if same[f"{a}={b}"]), None)) for k, b in enumerate(names)]
    rows = values.unpivot(["churn"], names, "feature", "value")
    stats = rows.groupBy("feature").agg(
        F.count_if(F.col("value") == 0).alias("n_zero"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value")
    )
    auc = roc_auc(rows, "churn", "value", by=["feature"]).select("feature", "roc_auc")
    known = users.sparkSession.createDataFrame(copies, "feature STRING, same_as STRING")
    return stats.join(known, "feature").join(auc, "feature").select(
        "feature", "n_zero", "min_value", "max_value", "mean_value", (F.col("min_value") == F.col("max_value")).alias("constant"), "same_as", "roc_auc"
    )


def audit_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features that are constant, copy another, or give the label away on their own."""
    return audit_features(stages.user_table(spark, data_dir), list(FEATURES))


def held_out_auc(users: DataFrame, variants: list[tuple[list[str], ModelConfig]]) -> DataFrame:
    """``variant, roc_auc, roc_auc_std`` of models that differ in features or settings, on the same folds.

    A variant is named by its place in the list. Mean and population standard deviation are over the folds
    that hold both classes, and null without any; a table without users has no rows.
    """
    first = variants[0][1]
    folded = written_once(training.stratified_folds(users, first.cv_folds, first.seed))

    def held_out(job) -> DataFrame:
        variant, fold = job
        return training.score_fold(folded, fold, *variants[variant]).select(F.lit(variant).alias("variant"), "fold", "churn", "churn_prob")

    jobs = [(variant, fold) for variant in range(len(variants)) for fold in range(first.cv_folds)]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores, *others = pool.map(held_out, jobs)
    for rows in others:
        scores = scores.unionByName(rows)
    folds = roc_auc(written_once(scores), "churn", "churn_prob", by=["variant", "fold"])
    return folds.groupBy("variant").agg(F.avg("roc_auc").alias("roc_auc"), F.stddev_pop("roc_auc").alias("roc_auc_std"))


def compare_models(users: DataFrame, candidates: list[ModelConfig]) -> DataFrame:
    """Held-out ROC-AUC of each candidate on the same folds, the best first.

    Columns ``model_type, max_depth, min_samples_leaf, roc_auc, roc_auc_std, rank``.
    Of equals, shallow trees and large leaves win.
    """
    means = held_out_auc(users, [(list(FEATURES), candidate) for candidate in candidates])
    names = [(k, c.model_type, c.max_depth, c.min_samples_leaf) for k, c in enumerate(candidates)]
    frame = users.sparkSession.createDataFrame(names, "variant INT, model_type STRING, max_depth INT, min_samples_leaf INT")
    # one row for each candidate
    order = Window.orderBy(F.desc_nulls_last("roc_auc"), F.desc("model_type"), "max_depth", F.desc("min_samples_leaf"))
    ranked = frame.join(means, "variant", "left").withColumn("rank", F.row_number().over(order))
    return ranked.select("model_type", "max_depth", "min_samples_leaf", "roc_auc", "roc_auc_std", "rank")


def gains_of_feature_sets(users: DataFrame, sets: dict[str, list[str]], base: str, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """What a model gains or loses with each set of features, against the set named ``base``.

    Columns ``feature_set, n_features, roc_auc, roc_auc_std, gain``; the last three are null if no fold has both classes.
    """
    means = held_out_auc(users, [(names, cfg) for names in sets.values()])
    sizes = [(k, name, len(names)) for k, (name, names) in enumerate(sets.items())]
    frame = users.sparkSession.createDataFrame(sizes, "variant INT, feature_set STRING, n_features INT").join(means, "variant", "left")
    # one row for each set
    reference = F.max(F.when(F.col("feature_set") == base, F.col("roc_auc"))).over(Window.partitionBy())
    return frame.select("feature_set", "n_features", "roc_auc", "roc_auc_std", (F.col("roc_auc") - reference).alias("gain"))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which groups of features the churn model needs, and whether artist variety and offers improve it."""
    offers = discovery_and_offer_features(spark, data_dir)
    sets = {"all": list(FEATURES), "extended": [*FEATURES, *(c for c in offers.columns if c != "userId")]}
    sets |= {f"without_{group}": [f for f in FEATURES if f not in names] for group, names in FEATURE_GROUPS.items()}
    return gains_of_feature_sets(stages.user_table(spark, data_dir).join(offers, "userId"), sets, "all")


def select_churn_model(spark: SparkSession, data_dir: str, candidates: list[ModelConfig] = CANDIDATES) -> DataFrame:
    """Compare the candidates and store the best one, fitted on all users, as a new version that is not live."""
    users = stages.user_table(spark, data_dir)
    ranking = written_once(compare_models(users, candidates))
    best = ranking.filter("rank = 1").first()
    chosen = next(c for c in candidates if (c.model_type, c.max_depth, c.min_samples_leaf) == tuple(best)[:3])
    path = model.registry(spark, data_dir).add(training.fit_bundle(users, list(FEATURES), chosen))
    ranking.coalesce(1).write.parquet(f"{path}/comparison")
    return ranking
