"""Jobs over the prediction log: decoding, alignment with labels, and model quality reports.

The current prediction of an ``(image_id, model_id)`` pair is its row with the
largest ``scored_at`` (rows equal in all three are copies). Predictions meet
labels by ``image_id`` with a join, never by row position, so the result does
not depend on file order or partitioning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convframe.functions.columns import (
    NUM_CLASSES,
    argmax_first,
    label_ok,
    norm_text,
    top_confidence,
    top_margin,
    utc_date,
    utc_week_monday,
    vector_ok,
)
from convframe.sources.images import current_versions
from convframe.sources.images import latest_by
from convframe.sources.tables import read_table

log = logging.getLogger(__name__)

# DuckDB statements below share these common table expressions.
PAIRS_SQL = r"""
p AS (
  SELECT * FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY image_id, model_id ORDER BY scored_at DESC) = 1),
d AS (
  SELECT image_id, model_id, scored_at, prediction,
    (prediction IS NOT NULL AND len(prediction) = 10
      AND len(list_filter(prediction, lambda x: x IS NULL OR isnan(x))) = 0) AS usable
  FROM p),
dc AS (
  SELECT *, CASE WHEN usable THEN CAST(list_position(prediction, list_max(prediction)) - 1 AS INTEGER) END
    AS predicted_class,
    CASE WHEN usable THEN list_max(prediction) END AS confidence
  FROM d),
lab AS (
  SELECT image_id, label, source FROM images
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) = 1),
pairs AS (
  SELECT dc.image_id, dc.model_id, CAST(lab.label AS INTEGER) AS label, dc.predicted_class,
    coalesce(dc.predicted_class = lab.label, false) AS correct, dc.confidence, dc.prediction, dc.usable,
    dc.scored_at, lab.source
  FROM dc JOIN lab ON dc.image_id = lab.image_id WHERE lab.label BETWEEN 0 AND 9)"""


def current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest logged prediction per (image_id, model_id), decoded."""
    log_df = read_table(spark, data_dir, "prediction_log")
    cur = latest_by(log_df, ["image_id", "model_id"], "scored_at", ["scored_at", "prediction"])
    return cur.select(
        "image_id",
        "model_id",
        "scored_at",
        "prediction",
        vector_ok("prediction").alias("usable"),
        argmax_first("prediction").alias("predicted_class"),
        top_confidence("prediction").alias("confidence"),
        top_margin("prediction").alias("margin"),
    )


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and source of every image's current version, when the label is a class 0-9."""
    cur = current_versions(spark, data_dir, ["label", "source"])
    return cur.where(label_ok("label")).select("image_id", F.col("label").cast("int").alias("label"), "source")


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current predictions joined to current labels by key, with a correctness flag."""
    preds = current_predictions(spark, data_dir)
    labels = current_labels(spark, data_dir)
    pairs = preds.join(labels, "image_id", "inner")
    return pairs.withColumn("correct", F.coalesce(F.col("predicted_class") == F.col("label"), F.lit(False)))


def align_labels(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Each current logged prediction paired with its image's current label, marked correct or not.

    With ``report`` the number of predictions left without a matching image
    or a usable label is counted and logged.
    """
    if report:
        preds = current_predictions(spark, data_dir).select("image_id")
        unmatched = preds.join(current_labels(spark, data_dir).select("image_id"), "image_id", "left_anti").count()
        log.info("align_labels: %d current predictions without a matching image or valid label", unmatched)
    return prediction_pairs(spark, data_dir).select("image_id", "model_id", "label", "predicted_class", "correct")


ALIGN_LABELS_SQL = "WITH" + PAIRS_SQL + """
SELECT image_id, model_id, label, predicted_class, correct FROM pairs"""


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, confidence and margin over the runner-up of each current logged prediction."""
    return current_predictions(spark, data_dir).select("image_id", "model_id", "predicted_class", "confidence", "margin")


DECODE_PREDICTIONS_SQL = "WITH" + PAIRS_SQL + """
SELECT image_id, model_id, predicted_class, confidence,
  CASE WHEN usable THEN list_sort(prediction, 'DESC')[1] - list_sort(prediction, 'DESC')[2] END AS margin
FROM dc"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per model, true label and predicted class (null class for unusable vectors)."""
    pairs = prediction_pairs(spark, data_dir)
    return pairs.groupBy("model_id", "label", "predicted_class").agg(F.count("*").alias("n"))


CONFUSION_MATRIX_SQL = "WITH" + PAIRS_SQL + """
SELECT model_id, label, predicted_class, count(*) AS n FROM pairs GROUP BY 1, 2, 3"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class 0-9 for every model with pairs."""
    pairs = prediction_pairs(spark, data_dir)
    roles = pairs.select(
        "model_id",
        F.explode(
            F.array(
                F.struct(F.col("label").alias("class"), F.lit(1).alias("s"), F.lit(0).alias("p"),
                         F.col("correct").cast("int").alias("tp")),
                F.struct(F.col("predicted_class").alias("class"), F.lit(0).alias("s"), F.lit(1).alias("p"),
                         F.lit(0).alias("tp")),
            )
        ).alias("r"),
    ).where(F.col("r.class").isNotNull())
    stats = roles.groupBy("model_id", F.col("r.class").alias("class")).agg(
        F.sum("r.s").cast("long").alias("support"),
        F.sum("r.p").cast("long").alias("predicted"),
        F.sum("r.tp").cast("long").alias("tp"),
    )
    grid = pairs.select("model_id").distinct().select(
        "model_id", F.explode(F.sequence(F.lit(0), F.lit(NUM_CLASSES - 1))).alias("class")
    )
    full = grid.join(stats, ["model_id", "class"], "left").na.fill(0, ["support", "predicted", "tp"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    full = full.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull(),
        F.when(
            (F.col("precision") + F.col("recall")) == 0, F.lit(0.0)
        ).otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))),
    )
    return full.withColumn("f1", f1).select(
        "model_id", F.col("class").cast("int").alias("class"), "support", "predicted", "tp", "precision", "recall",
        "f1",
    )


PER_CLASS_METRICS_SQL = "WITH" + PAIRS_SQL + """,
g AS (SELECT m.model_id, c.class FROM (SELECT DISTINCT model_id FROM pairs) m,
      (SELECT CAST(range AS INTEGER) AS class FROM range(10)) c),
s AS (
  SELECT g.model_id, g.class,
    count(*) FILTER (WHERE pairs.label = g.class) AS support,
    count(*) FILTER (WHERE pairs.predicted_class = g.class) AS predicted,
    count(*) FILTER (WHERE pairs.label = g.class AND pairs.predicted_class = g.class) AS tp
  FROM g LEFT JOIN pairs ON pairs.model_id = g.model_id GROUP BY 1, 2),
m AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
    CASE WHEN support > 0 THEN tp / support END AS recall FROM s)
SELECT model_id, class, support, predicted, tp, precision, recall,
  CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""


def accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's accuracy per source collection of the images."""
    pairs = prediction_pairs(spark, data_dir)
    agg = pairs.groupBy("model_id", "source").agg(
        F.count("*").alias("n"), F.count_if("correct").alias("n_correct")
    )
    return agg.withColumn("accuracy_pct", 100.0 * F.col("n_correct") / F.col("n"))


ACCURACY_BY_SOURCE_SQL = "WITH" + PAIRS_SQL + """
SELECT model_id, source, count(*) AS n, count(*) FILTER (WHERE correct) AS n_correct,
  100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy_pct
FROM pairs GROUP BY 1, 2"""


def accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's accuracy by the ISO week (Monday, UTC) of its current prediction."""
    pairs = prediction_pairs(spark, data_dir).withColumn("week", utc_week_monday("scored_at"))
    agg = pairs.groupBy("model_id", "week").agg(F.count("*").alias("n"), F.count_if("correct").alias("n_correct"))
    return agg.withColumn("accuracy_pct", 100.0 * F.col("n_correct") / F.col("n"))


ACCURACY_BY_WEEK_SQL = "WITH" + PAIRS_SQL + """
SELECT model_id, CAST(date_trunc('week', scored_at) AS DATE) AS week, count(*) AS n,
  count(*) FILTER (WHERE correct) AS n_correct,
  100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy_pct
FROM pairs GROUP BY 1, 2"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence versus observed accuracy in ten bins per model, with the expected calibration error."""
    pairs = prediction_pairs(spark, data_dir).where(F.col("predicted_class").isNotNull())
    conf = F.col("confidence").cast("double")
    pairs = pairs.withColumn("conf", conf).withColumn(
        "bin", F.least(F.floor(F.col("conf") * 10), F.lit(9)).cast("int")
    )
    bins = pairs.groupBy("model_id", "bin").agg(
        F.count("*").alias("n"),
        F.avg("conf").alias("mean_confidence"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
    )
    # At most ten rows per model remain, so the per-model window is small.
    w = Window.partitionBy("model_id")
    ece = F.sum(F.col("n") * F.abs(F.col("accuracy") - F.col("mean_confidence"))).over(w) / F.sum("n").over(w)
    return bins.withColumn("ece", ece)


CALIBRATION_BINS_SQL = "WITH" + PAIRS_SQL + """,
b AS (
  SELECT model_id, CAST(least(floor(CAST(confidence AS DOUBLE) * 10), 9) AS INTEGER) AS bin,
    count(*) AS n, avg(CAST(confidence AS DOUBLE)) AS mean_confidence, avg(CAST(correct AS DOUBLE)) AS accuracy
  FROM pairs WHERE predicted_class IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(n * abs(accuracy - mean_confidence)) OVER (PARTITION BY model_id)
  / sum(n) OVER (PARTITION BY model_id) AS ece FROM b"""


def confident_errors_top_k(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Per model, the k wrong predictions made with the highest confidence.

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so each map task forwards at most k rows per
    model however many errors one model has.
    """
    errs = prediction_pairs(spark, data_dir).where(~F.col("correct") & F.col("predicted_class").isNotNull())
    w = Window.partitionBy("model_id").orderBy(F.col("confidence").desc(), F.col("image_id").asc())
    ranked = errs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "model_id", F.col("rank").cast("int").alias("rank"), "image_id", "label", "predicted_class", "confidence"
    )


CONFIDENT_ERRORS_TOP_K_SQL = "WITH" + PAIRS_SQL + """,
r AS (
  SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY confidence DESC, image_id) AS INTEGER)
    AS rank, image_id, label, predicted_class, confidence
  FROM pairs WHERE NOT correct AND predicted_class IS NOT NULL)
SELECT * FROM r WHERE rank <= 50"""


def low_confidence_queue(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.5, min_margin: float = 0.1
) -> DataFrame:
    """Current predictions to review: unusable, below ``min_confidence``, or with a small margin."""
    cur = current_predictions(spark, data_dir)
    reason = (
        F.when(~F.col("usable"), F.lit("unusable"))
        .when(F.col("confidence") < F.lit(min_confidence), F.lit("low_confidence"))
        .when(F.col("margin") < F.lit(min_margin), F.lit("small_margin"))
    )
    return cur.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "image_id", "model_id", "confidence", "margin", "reason"
    )


LOW_CONFIDENCE_QUEUE_SQL = "WITH" + PAIRS_SQL + """,
q AS (
  SELECT image_id, model_id, confidence,
    CASE WHEN usable THEN list_sort(prediction, 'DESC')[1] - list_sort(prediction, 'DESC')[2] END AS margin, usable
  FROM dc)
SELECT image_id, model_id, confidence, margin,
  CASE WHEN NOT usable THEN 'unusable' WHEN confidence < 0.5 THEN 'low_confidence'
       WHEN margin < 0.1 THEN 'small_margin' END AS reason
FROM q WHERE NOT usable OR confidence < 0.5 OR margin < 0.1"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of models, agreement and correctness on the images both have scored.

    Each image has at most one current pair per model, so the self-join on
    ``image_id`` emits at most (models per image)^2 rows per image.
    """
    pairs = prediction_pairs(spark, data_dir).select("image_id", "model_id", "predicted_class", "correct")
    a = pairs.alias("a")
    b = pairs.alias("b")
    both = a.join(b, (F.col("a.image_id") == F.col("b.image_id")) & (F.col("a.model_id") < F.col("b.model_id")))
    agree = F.col("a.predicted_class").isNotNull() & (F.col("a.predicted_class") == F.col("b.predicted_class"))
    agg = both.groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")).agg(
        F.count("*").alias("n_common"),
        F.count_if(F.coalesce(agree, F.lit(False))).alias("agree"),
        F.count_if(F.col("a.correct") & F.col("b.correct")).alias("both_correct"),
        F.count_if(F.col("a.correct") & ~F.col("b.correct")).alias("only_a_correct"),
        F.count_if(~F.col("a.correct") & F.col("b.correct")).alias("only_b_correct"),
    )
    return agg.select(
        "model_a", "model_b", "n_common", "agree", (F.col("agree") / F.col("n_common")).alias("agreement"),
        "both_correct", "only_a_correct", "only_b_correct",
    )


MODEL_AGREEMENT_SQL = "WITH" + PAIRS_SQL + """
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_common,
  count(*) FILTER (WHERE a.predicted_class IS NOT NULL AND a.predicted_class = b.predicted_class) AS agree,
  count(*) FILTER (WHERE a.predicted_class IS NOT NULL AND a.predicted_class = b.predicted_class) / count(*)
    AS agreement,
  count(*) FILTER (WHERE a.correct AND b.correct) AS both_correct,
  count(*) FILTER (WHERE a.correct AND NOT b.correct) AS only_a_correct,
  count(*) FILTER (WHERE NOT a.correct AND b.correct) AS only_b_correct
FROM pairs a JOIN pairs b ON a.image_id = b.image_id AND a.model_id < b.model_id GROUP BY 1, 2"""


def rescoring_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far predictions moved between the first and last scoring of the same image by the same model."""
    log_df = read_table(spark, data_dir, "prediction_log")
    g = log_df.groupBy("image_id", "model_id").agg(
        F.count_distinct("scored_at").alias("scores"),
        F.min("scored_at").alias("first_at"),
        F.max("scored_at").alias("last_at"),
        F.min_by("prediction", "scored_at").alias("first_p"),
        F.max_by("prediction", "scored_at").alias("last_p"),
    ).where(F.col("scores") >= 2)
    both_ok = vector_ok("first_p") & vector_ok("last_p")
    diff = F.array_max(
        F.zip_with("first_p", "last_p", lambda x, y: F.abs(x.cast("double") - y.cast("double")))
    )
    return g.select(
        "image_id", "model_id", "scores", "first_at", "last_at",
        F.when(both_ok, diff).alias("max_abs_change"),
        F.when(both_ok, argmax_first("first_p") != argmax_first("last_p")).alias("class_changed"),
    )


RESCORING_CHANGES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM prediction_log),
g AS (
  SELECT image_id, model_id, count(DISTINCT scored_at) AS scores, min(scored_at) AS first_at,
    max(scored_at) AS last_at, arg_min_null(prediction, scored_at) AS f, arg_max_null(prediction, scored_at) AS l
  FROM r GROUP BY 1, 2 HAVING count(DISTINCT scored_at) >= 2),
u AS (
  SELECT *,
    (f IS NOT NULL AND len(f) = 10 AND len(list_filter(f, lambda x: x IS NULL OR isnan(x))) = 0
     AND l IS NOT NULL AND len(l) = 10 AND len(list_filter(l, lambda x: x IS NULL OR isnan(x))) = 0) AS ok
  FROM g)
SELECT image_id, model_id, scores, first_at, last_at,
  CASE WHEN ok THEN list_max(list_transform(list_zip(f, l), lambda z: abs(CAST(z[1] AS DOUBLE) - CAST(z[2] AS DOUBLE)))) END
    AS max_abs_change,
  CASE WHEN ok THEN list_position(f, list_max(f)) <> list_position(l, list_max(l)) END AS class_changed
FROM u"""


def _usable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct logged scoring events with a usable vector, with class and UTC day."""
    events = read_table(spark, data_dir, "prediction_log").dropDuplicates(["image_id", "model_id", "scored_at"])
    events = events.where(vector_ok("prediction"))
    return events.select(
        "model_id", utc_date("scored_at").alias("day"), argmax_first("prediction").alias("predicted_class")
    )


def daily_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring events per model, day and predicted class, with the class's share of the day."""
    counts = _usable_events(spark, data_dir).groupBy("model_id", "day", "predicted_class").agg(
        F.count("*").alias("n")
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("model_id", "day")))


EVENTS_SQL = r"""
ev AS (
  SELECT model_id, CAST(scored_at AS DATE) AS day,
    CAST(list_position(prediction, list_max(prediction)) - 1 AS INTEGER) AS predicted_class
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE prediction IS NOT NULL AND len(prediction) = 10
    AND len(list_filter(prediction, lambda x: x IS NULL OR isnan(x))) = 0)"""

DAILY_PREDICTION_MIX_SQL = "WITH" + EVENTS_SQL + """
SELECT model_id, day, predicted_class, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY model_id, day) AS share
FROM ev GROUP BY 1, 2, 3"""


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-variation distance of each model-day's class mix from the model's overall mix."""
    ev = _usable_events(spark, data_dir)
    per_class = [F.count_if(F.col("predicted_class") == c).alias(f"c{c}") for c in range(NUM_CLASSES)]
    daily = ev.groupBy("model_id", "day").agg(F.count("*").alias("n"), *per_class)
    daily = daily.select("model_id", "day", "n", F.array(*[F.col(f"c{c}") for c in range(NUM_CLASSES)]).alias("counts"))
    overall = daily.groupBy("model_id").agg(
        F.sum("n").alias("m_n"), *[F.sum(F.get(F.col("counts"), c)).alias(f"m{c}") for c in range(NUM_CLASSES)]
    ).select("model_id", "m_n", F.array(*[F.col(f"m{c}") for c in range(NUM_CLASSES)]).alias("m_counts"))
    j = daily.join(overall, "model_id")
    tv = 0.5 * F.aggregate(
        F.zip_with("counts", "m_counts", lambda d, m: F.abs(d / F.col("n") - m / F.col("m_n"))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    top = (F.array_position("counts", F.array_max("counts")) - 1).cast("int")
    return j.select("model_id", "day", "n", tv.alias("tv_distance"), top.alias("top_class"))


PREDICTION_DRIFT_SQL = "WITH" + EVENTS_SQL + """,
c AS (SELECT model_id, day, predicted_class, count(*) AS n FROM ev GROUP BY 1, 2, 3),
dn AS (SELECT model_id, day, sum(n) AS dn FROM c GROUP BY 1, 2),
mc AS (SELECT model_id, predicted_class, sum(n) AS n FROM c GROUP BY 1, 2),
mn AS (SELECT model_id, sum(n) AS mn FROM c GROUP BY 1),
grid AS (SELECT dn.model_id, dn.day, dn.dn, k.cls FROM dn, (SELECT CAST(range AS INTEGER) AS cls FROM range(10)) k),
t AS (
  SELECT g.model_id, g.day, g.dn, g.cls, coalesce(c.n, 0) AS dc, coalesce(mc.n, 0) AS mcn, mn.mn
  FROM grid g
  LEFT JOIN c ON c.model_id = g.model_id AND c.day = g.day AND c.predicted_class = g.cls
  LEFT JOIN mc ON mc.model_id = g.model_id AND mc.predicted_class = g.cls
  JOIN mn ON mn.model_id = g.model_id)
SELECT model_id, day, CAST(dn AS BIGINT) AS n, 0.5 * sum(abs(dc / dn - mcn / mn)) AS tv_distance,
  CAST(arg_max(cls, dc * 100 - cls) AS INTEGER) AS top_class
FROM t GROUP BY model_id, day, dn"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered models ranked by accuracy on their current logged predictions, with log loss."""
    pairs = prediction_pairs(spark, data_dir)
    p_label = F.get(F.col("prediction"), F.col("label")).cast("double")
    loss = F.when(F.col("usable"), -F.log(F.greatest(p_label, F.lit(1e-7))))
    stats = pairs.groupBy("model_id").agg(
        F.count("*").alias("pairs"), F.count_if("correct").alias("n_correct"), F.avg(loss).alias("log_loss")
    )
    reg = read_table(spark, data_dir, "model_registry").select(
        "model_id", "name", norm_text("status").alias("status")
    )
    board = reg.join(stats, "model_id", "left").select(
        "model_id", "name", "status",
        F.coalesce(F.col("pairs"), F.lit(0)).alias("pairs"),
        F.when(F.col("pairs") > 0, 100.0 * F.col("n_correct") / F.col("pairs")).alias("accuracy_pct"),
        "log_loss",
    )
    # The registry is a small dimension table, so a global window over it is cheap.
    w = Window.orderBy(F.col("accuracy_pct").desc_nulls_last(), F.col("model_id").asc())
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


MODEL_LEADERBOARD_SQL = "WITH" + PAIRS_SQL + r""",
s AS (
  SELECT model_id, count(*) AS pairs, count(*) FILTER (WHERE correct) AS n_correct,
    avg(CASE WHEN usable THEN -ln(greatest(CAST(prediction[label + 1] AS DOUBLE), 1e-7)) END) AS log_loss
  FROM pairs GROUP BY 1),
b AS (
  SELECT r.model_id, r.name, lower(regexp_replace(r.status, '^\s+|\s+$', '', 'g')) AS status,
    coalesce(s.pairs, 0) AS pairs, CASE WHEN s.pairs > 0 THEN 100.0 * s.n_correct / s.pairs END AS accuracy_pct,
    s.log_loss
  FROM model_registry r LEFT JOIN s USING (model_id))
SELECT *, CAST(row_number() OVER (ORDER BY accuracy_pct DESC NULLS LAST, model_id) AS INTEGER) AS rank FROM b"""


def evaluate_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's accuracy on its current logged predictions against current labels."""
    pairs = prediction_pairs(spark, data_dir)
    agg = pairs.groupBy("model_id").agg(F.count("*").alias("n_images"), F.count_if("correct").alias("n_correct"))
    return agg.withColumn("accuracy_pct", 100.0 * F.col("n_correct") / F.col("n_images"))


EVALUATE_PREDICTION_LOG_SQL = "WITH" + PAIRS_SQL + """
SELECT model_id, count(*) AS n_images, count(*) FILTER (WHERE correct) AS n_correct,
  100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy_pct
FROM pairs GROUP BY 1"""


def ready_model_ids(spark: SparkSession, data_dir: str) -> list[int]:
    """Ids of registered models whose status is 'ready' (the registry is a small dimension)."""
    reg = read_table(spark, data_dir, "model_registry")
    rows = reg.where(norm_text("status") == "ready").select("model_id").distinct().collect()
    return sorted(int(r.model_id) for r in rows)


def unscored_test_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ready model and source: valid current test images and how many have a usable current prediction."""
    from convframe.sources.images import valid_current_images

    tests = valid_current_images(spark, data_dir, ["source"], split="test")
    ready = ready_model_ids(spark, data_dir)
    per_source = tests.groupBy("source").agg(F.count("*").alias("test_images"))
    preds = current_predictions(spark, data_dir).where(
        F.col("usable") & F.col("model_id").isin(ready)
    ).select("image_id", "model_id")
    covered = tests.join(preds, "image_id").groupBy("model_id", "source").agg(F.count("*").alias("covered"))
    grid = per_source.select(
        "source", "test_images", F.explode(F.array(*[F.lit(m).cast("long") for m in ready])).alias("model_id")
    ) if ready else per_source.select("source", "test_images", F.lit(None).cast("long").alias("model_id")).limit(0)
    out = grid.join(covered, ["model_id", "source"], "left").select(
        "model_id", "source", "test_images", F.coalesce(F.col("covered"), F.lit(0)).cast("long").alias("covered")
    )
    return out.withColumn("coverage", F.col("covered") / F.col("test_images"))


UNSCORED_TEST_IMAGES_SQL = r"""
WITH cur AS (
  SELECT *, lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) AS split_norm FROM images
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) = 1),
t AS (
  SELECT image_id, source FROM cur
  WHERE split_norm = 'test' AND label BETWEEN 0 AND 9 AND pixels IS NOT NULL AND len(pixels) = 784
    AND height * width * channels = 784 AND len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) = 0),
m AS (SELECT model_id FROM model_registry WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'ready'),
p AS (
  SELECT * FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY image_id, model_id ORDER BY scored_at DESC) = 1),
u AS (
  SELECT image_id, model_id FROM p WHERE prediction IS NOT NULL AND len(prediction) = 10
    AND len(list_filter(prediction, lambda x: x IS NULL OR isnan(x))) = 0)
SELECT m.model_id, t.source, count(*) AS test_images, count(u.image_id) AS covered,
  count(u.image_id) / count(*) AS coverage
FROM m CROSS JOIN t LEFT JOIN u ON u.image_id = t.image_id AND u.model_id = m.model_id
GROUP BY 1, 2"""


def per_source_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per model, image source, true label and predicted class.

    Finds collections whose labels disagree with every model (a labelling
    problem at the source) rather than with one model.
    """
    pairs = prediction_pairs(spark, data_dir)
    return pairs.groupBy("model_id", "source", "label", "predicted_class").agg(F.count("*").alias("n"))


PER_SOURCE_CONFUSION_SQL = "WITH" + PAIRS_SQL + """
SELECT model_id, source, label, predicted_class, count(*) AS n FROM pairs GROUP BY 1, 2, 3, 4"""


def model_drift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, source and ISO week: how far the predicted-class mix moved from the model's overall mix.

    Uses every distinct usable scoring event joined to the image's current
    source; ``tv_distance`` is half the L1 distance between the week's and
    the model's overall class shares, so drift can be traced to a collection.
    """
    events = read_table(spark, data_dir, "prediction_log").dropDuplicates(["image_id", "model_id", "scored_at"])
    events = events.where(vector_ok("prediction")).select(
        "image_id", "model_id", utc_week_monday("scored_at").alias("week"),
        argmax_first("prediction").alias("predicted_class"),
    )
    sources = current_versions(spark, data_dir, ["source"]).select("image_id", "source")
    ev = events.join(sources, "image_id")
    per_class = [F.count_if(F.col("predicted_class") == c).alias(f"c{c}") for c in range(NUM_CLASSES)]
    cell = ev.groupBy("model_id", "source", "week").agg(F.count("*").alias("n"), *per_class)
    cell = cell.select("model_id", "source", "week", "n",
                       F.array(*[F.col(f"c{c}") for c in range(NUM_CLASSES)]).alias("counts"))
    overall = cell.groupBy("model_id").agg(
        F.sum("n").alias("m_n"), *[F.sum(F.get(F.col("counts"), c)).alias(f"m{c}") for c in range(NUM_CLASSES)]
    ).select("model_id", "m_n", F.array(*[F.col(f"m{c}") for c in range(NUM_CLASSES)]).alias("m_counts"))
    j = cell.join(overall, "model_id")
    tv = 0.5 * F.aggregate(
        F.zip_with("counts", "m_counts", lambda d, m: F.abs(d / F.col("n") - m / F.col("m_n"))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return j.select("model_id", "source", "week", "n", tv.alias("tv_distance"))


MODEL_DRIFT_BY_SOURCE_SQL = r"""
WITH ev AS (
  SELECT image_id, model_id, CAST(date_trunc('week', scored_at) AS DATE) AS week,
    CAST(list_position(prediction, list_max(prediction)) - 1 AS INTEGER) AS cls
  FROM (SELECT DISTINCT * FROM prediction_log)
  WHERE prediction IS NOT NULL AND len(prediction) = 10
    AND len(list_filter(prediction, lambda x: x IS NULL OR isnan(x))) = 0),
src AS (
  SELECT image_id, source FROM images
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) = 1),
e AS (SELECT ev.*, src.source FROM ev JOIN src USING (image_id)),
cell AS (SELECT model_id, source, week, count(*) AS n FROM e GROUP BY 1, 2, 3),
cc AS (SELECT model_id, source, week, cls, count(*) AS k FROM e GROUP BY 1, 2, 3, 4),
mc AS (SELECT model_id, cls, count(*) AS k FROM e GROUP BY 1, 2),
mn AS (SELECT model_id, count(*) AS n FROM e GROUP BY 1),
grid AS (SELECT cell.*, c.cls FROM cell, (SELECT CAST(range AS INTEGER) AS cls FROM range(10)) c),
t AS (
  SELECT g.model_id, g.source, g.week, g.n, coalesce(cc.k, 0) AS dk, coalesce(mc.k, 0) AS mk, mn.n AS m_n
  FROM grid g
  LEFT JOIN cc ON cc.model_id = g.model_id AND cc.source = g.source AND cc.week = g.week AND cc.cls = g.cls
  LEFT JOIN mc ON mc.model_id = g.model_id AND mc.cls = g.cls
  JOIN mn ON mn.model_id = g.model_id)
SELECT model_id, source, week, n, 0.5 * sum(abs(dk / n - mk / m_n)) AS tv_distance
FROM t GROUP BY model_id, source, week, n"""
