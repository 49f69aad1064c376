"""Scoring requests: parse free-form JSON bodies, align to the model features, score.

A body is parsed once into Spark's semi-structured ``VARIANT``; each feature
is then read by key with its JSON type, so a quoted number can be told from
a number and a boolean or nested value from both. Everything runs in the
JVM, in batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_MODEL, FEATURES
from churnwise.functions.columns import strip_ws
from churnwise.operators import training
from churnwise.operators.cleaning import number_of_tasks
from churnwise.session import written_once

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


_END = "end of body"


def enable_duplicate_keys(spark) -> None:
    """JSON objects with a repeated key keep the last value, as a JSON reader would."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``__v`` (the parsed body, null when malformed) and ``__kind`` ('object', 'not_object', 'malformed')."""
    enable_duplicate_keys(df.sparkSession)
    # The parser ignores what follows a value. As the first of two array items, a body must end where its value ends.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(f',"{_END}"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == F.lit(_END)
    with_v = df.withColumn("__v", F.when(alone, F.try_variant_get(pair, "$[0]", "variant")))
    kind = (
        F.when(F.col("__v").isNull(), F.lit("malformed"))
        .when(F.schema_of_variant(F.col("__v")).startswith("OBJECT<"), F.lit("object"))
        .otherwise(F.lit("not_object"))
    )
    return with_v.withColumn("__kind", kind)


def feature_value(v: Column, name: str) -> Column:
    """A JSON number gives its value, a trimmed decimal string its number, anything else 0."""
    item = F.try_variant_get(v, f"$.{name}", "variant")
    item_type = F.schema_of_variant(item)
    # Read the value from the extracted item, not by walking the whole body again.
    text = strip_ws(F.try_variant_get(item, "$", "string"))
    number = F.try_variant_get(item, "$", "double")
    return (
        F.when(item_type.rlike(_NUMERIC_TYPES), number)
        .when((item_type == F.lit("STRING")) & text.rlike(_DECIMAL_TEXT), text.cast("double"))
        .otherwise(F.lit(0.0))
    )


def align_features(df: DataFrame, features: list[str] = list(FEATURES), keep: list[str] | None = None) -> DataFrame:
    """Valid object bodies as the model features in training order (DOUBLE, defaults 0)."""
    keep = keep if keep is not None else [c for c in df.columns if c != "payload"]
    objects = parsed(df).filter(F.col("__kind") == "object")
    return objects.select(
        *keep, *[F.coalesce(feature_value(F.col("__v"), f), F.lit(0.0)).alias(f) for f in features]
    )


def invalid_requests(df: DataFrame) -> DataFrame:
    """Bodies that are not JSON ('malformed') or not a JSON object ('not_object'), unchanged."""
    marked = parsed(df).filter(F.col("__kind") != "object")
    return marked.select(*df.columns, F.col("__kind").alias("reason"))


def score(bundle: training.Bundle, aligned: DataFrame, threshold: float = DEFAULT_MODEL.serving_threshold) -> DataFrame:
    """churn_prob from the bundle (its own scaler) and churn_pred = prob > threshold (the likelier class)."""
    scored = training.predict_proba(bundle, aligned)
    return scored.withColumn("churn_pred", (F.col("churn_prob") > F.lit(threshold)).cast("int"))


def with_verdict(df: DataFrame, cutoff: float = DEFAULT_MODEL.display_threshold) -> DataFrame:
    """Displayed verdict ('churned' when prob >= cutoff) and the probability as a 2-decimal percentage."""
    return df.withColumn(
        "verdict", F.when(F.col("churn_prob") >= F.lit(cutoff), F.lit("churned")).otherwise(F.lit("not churned"))
    ).withColumn("pct", F.round(F.col("churn_prob") * 100, 2))


def explain(bundle: training.Bundle, users: DataFrame, means: dict[str, float]) -> DataFrame:
    """How much each feature raises or lowers a user's probability, against an average value of it.

    ``users`` has ``userId``, the features and ``churn_prob``. One row per user and feature: ``userId, feature,
    value, churn_prob, effect, rank``, where rank 1 raises the risk most and ties go by feature order.
    """
    names = bundle.features
    numbers = written_once(users.select("userId", "churn_prob", *(F.col(f).cast("double").alias(f) for f in names)))
    # Each user becomes as many rows as there are features, which are ranked where they are made.
    numbers = numbers.repartition(*number_of_tasks(users.sparkSession, numbers.count() * len(names)), "userId")
    values = F.array(*(F.struct(F.lit(k).alias("place"), F.lit(f).alias("feature"), F.col(f).alias("value")) for k, f in enumerate(names)))
    each = numbers.withColumn("own", F.explode(values))
    replaced = each.withColumns({f: F.when(F.col("own.feature") == f, F.lit(means[f])).otherwise(F.col(f)) for f in names})
    effects = training.predict_proba(bundle, replaced, "other_prob").withColumn("effect", F.col("churn_prob") - F.col("other_prob"))
    order = Window.partitionBy("userId").orderBy(F.desc("effect"), "own.place")
    return effects.select("userId", "own.feature", "own.value", "churn_prob", "effect", F.row_number().over(order).alias("rank"))


def verdict_changes(live: training.Bundle, candidate: training.Bundle, aligned: DataFrame, threshold: float = DEFAULT_MODEL.serving_threshold) -> DataFrame:
    """For each UTC date of ``received_at``: requests whose predicted class the candidate would change, and by how much scores shift."""
    both = training.predict_proba(candidate, training.predict_proba(live, aligned, "live_prob"), "candidate_prob")
    old, new = F.col("live_prob") > threshold, F.col("candidate_prob") > threshold
    shift = F.col("candidate_prob") - F.col("live_prob")
    return both.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(~old & new).alias("n_raised"), F.count_if(old & ~new).alias("n_lowered"),
        F.avg(shift).alias("mean_shift"), F.max(F.abs(shift)).alias("max_shift"),
    )
