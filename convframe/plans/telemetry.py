"""Jobs over the training telemetry: per-worker step log and the run table.

A run that restarts logs the interrupted epoch again under a larger
``attempt``. The kept rows are, per ``(run_id, epoch, step, worker)``, those
of the largest attempt, with exact copies counted once. That selection is a
``max_by`` aggregate, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convframe.functions.columns import norm_text, seconds_between
from convframe.operators.ordered import trailing_mean
from convframe.sources.images import latest_by
from convframe.sources.tables import read_table

KEPT_SQL = r"""
s AS (SELECT DISTINCT * FROM step_log),
kept AS (
  SELECT * FROM s
  QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, epoch, step, worker))"""


def kept_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step rows of the largest attempt per (run, epoch, step, worker), copies once."""
    steps = read_table(spark, data_dir, "step_log")
    return latest_by(
        steps, ["run_id", "epoch", "step", "worker"], "attempt", ["attempt", "n", "loss_sum", "n_correct", "logged_at"]
    )


def _loss_ok() -> F.Column:
    return F.col("loss_sum").isNotNull() & ~F.isnan("loss_sum")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy per run and epoch from the kept step rows."""
    k = kept_steps(spark, data_dir)
    return summarize_epochs(k)


def summarize_epochs(kept: DataFrame) -> DataFrame:
    ok = _loss_ok()
    agg = kept.groupBy("run_id", "epoch").agg(
        F.count_distinct("step").alias("steps"),
        F.sum("n").cast("long").alias("n"),
        F.sum(F.when(ok, F.col("loss_sum"))).alias("_ls"),
        F.sum(F.when(ok, F.col("n"))).alias("_ln"),
        F.sum("n_correct").alias("_nc"),
        F.count_if(~ok).alias("bad_loss_rows"),
    )
    return agg.select(
        "run_id", "epoch", "steps", "n",
        F.when(F.col("_ln") > 0, F.col("_ls") / F.col("_ln")).alias("loss"),
        (F.col("_nc") / F.col("n")).alias("accuracy"),
        "bad_loss_rows",
    )


EPOCH_METRICS_SQL = "WITH" + KEPT_SQL + """
SELECT run_id, epoch, count(DISTINCT step) AS steps, CAST(sum(n) AS BIGINT) AS n,
  CASE WHEN sum(n) FILTER (WHERE loss_sum IS NOT NULL AND NOT isnan(loss_sum)) > 0 THEN
    sum(loss_sum) FILTER (WHERE loss_sum IS NOT NULL AND NOT isnan(loss_sum))
    / sum(n) FILTER (WHERE loss_sum IS NOT NULL AND NOT isnan(loss_sum)) END AS loss,
  sum(n_correct) / sum(n) AS accuracy,
  count(*) FILTER (WHERE loss_sum IS NULL OR isnan(loss_sum)) AS bad_loss_rows
FROM kept GROUP BY 1, 2"""


def loss_moving_average(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Per-step loss of every run with a trailing mean over the step and the 49 before it."""
    k = kept_steps(spark, data_dir)
    ok = _loss_ok()
    per_step = k.groupBy("run_id", "epoch", "step").agg(
        F.sum(F.when(ok, F.col("loss_sum"))).alias("_ls"), F.sum(F.when(ok, F.col("n"))).alias("_ln")
    ).select("run_id", "epoch", "step", F.when(F.col("_ln") > 0, F.col("_ls") / F.col("_ln")).alias("step_loss"))
    # A trailing window per run, computed on range partitions so a long run spreads over many tasks.
    return trailing_mean(per_step, "run_id", ["epoch", "step"], "step_loss", window, "avg_loss")


LOSS_MOVING_AVERAGE_SQL = "WITH" + KEPT_SQL + """,
ps AS (
  SELECT run_id, epoch, step,
    CASE WHEN sum(n) FILTER (WHERE loss_sum IS NOT NULL AND NOT isnan(loss_sum)) > 0 THEN
      sum(loss_sum) FILTER (WHERE loss_sum IS NOT NULL AND NOT isnan(loss_sum))
      / sum(n) FILTER (WHERE loss_sum IS NOT NULL AND NOT isnan(loss_sum)) END AS step_loss
  FROM kept GROUP BY 1, 2, 3)
SELECT *, avg(step_loss) OVER (PARTITION BY run_id ORDER BY epoch, step ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
  AS avg_loss FROM ps"""


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock duration and images per second of every training run."""
    images = kept_steps(spark, data_dir).groupBy("run_id").agg(F.sum("n").cast("long").alias("images"))
    runs = read_table(spark, data_dir, "training_runs")
    j = runs.join(images, "run_id", "left")
    dur = F.when(F.col("ended_at").isNotNull(), seconds_between("ended_at", "started_at"))
    j = j.select(
        "run_id", norm_text("status").alias("status"), "nodes", "num_slots",
        F.coalesce(F.col("images"), F.lit(0)).cast("long").alias("images"), dur.alias("duration_s"),
    )
    return j.withColumn(
        "images_per_s", F.when(F.col("duration_s") != 0, F.col("images") / F.col("duration_s"))
    )


RUN_THROUGHPUT_SQL = "WITH" + KEPT_SQL + r""",
i AS (SELECT run_id, CAST(sum(n) AS BIGINT) AS images FROM kept GROUP BY 1),
r AS (
  SELECT t.run_id, lower(regexp_replace(t.status, '^\s+|\s+$', '', 'g')) AS status, t.nodes, t.num_slots,
    coalesce(i.images, 0) AS images,
    CASE WHEN t.ended_at IS NOT NULL THEN (epoch_us(t.ended_at) - epoch_us(t.started_at)) / 1e6 END AS duration_s
  FROM training_runs t LEFT JOIN i USING (run_id))
SELECT *, CASE WHEN duration_s <> 0 THEN images / duration_s END AS images_per_s FROM r"""


def scaling_by_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean throughput of finished runs per cluster size, as speed-up over single-node runs."""
    t = run_throughput(spark, data_dir).where((F.col("status") == "finished") & F.col("images_per_s").isNotNull())
    g = t.groupBy("nodes").agg(F.count("*").alias("runs"), F.avg("images_per_s").alias("mean_images_per_s"))
    # One row per cluster size remains, so the global window is tiny.
    base = F.max(F.when(F.col("nodes") == 1, F.col("mean_images_per_s"))).over(Window.partitionBy())
    g = g.withColumn("speedup", F.col("mean_images_per_s") / base)
    return g.withColumn("efficiency", F.col("speedup") / F.col("nodes"))


SCALING_BY_NODES_SQL = RUN_THROUGHPUT_SQL.replace(
    "SELECT *, CASE WHEN duration_s <> 0 THEN images / duration_s END AS images_per_s FROM r",
    """, tp AS (SELECT *, CASE WHEN duration_s <> 0 THEN images / duration_s END AS images_per_s FROM r),
g AS (
  SELECT nodes, count(*) AS runs, avg(images_per_s) AS mean_images_per_s FROM tp
  WHERE status = 'finished' AND images_per_s IS NOT NULL GROUP BY 1)
SELECT nodes, runs, mean_images_per_s,
  mean_images_per_s / max(CASE WHEN nodes = 1 THEN mean_images_per_s END) OVER () AS speedup,
  mean_images_per_s / max(CASE WHEN nodes = 1 THEN mean_images_per_s END) OVER () / nodes AS efficiency
FROM g""",
)


def restart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that restarted: attempts, resumed epoch, repeated steps and downtime."""
    steps = read_table(spark, data_dir, "step_log")
    per_attempt = steps.groupBy("run_id", "attempt").agg(
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"), F.min("epoch").alias("min_epoch")
    )
    # A run has a handful of attempts, so sorting them per run is cheap.
    runs = per_attempt.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("attempt", "first_at", "last_at", "min_epoch")), asc=False).alias("a")
    ).where(F.get(F.col("a"), 0)["attempt"] >= 2)
    repeated = (
        steps.groupBy("run_id", "epoch", "step")
        .agg(F.count_distinct("attempt").alias("k"))
        .groupBy("run_id")
        .agg(F.count_if(F.col("k") > 1).alias("repeated_steps"))
    )
    out = runs.join(repeated, "run_id", "left").select(
        "run_id",
        F.get(F.col("a"), 0)["attempt"].alias("attempts"),
        F.get(F.col("a"), 0)["min_epoch"].alias("resumed_epoch"),
        F.coalesce(F.col("repeated_steps"), F.lit(0)).alias("repeated_steps"),
        seconds_between(F.get(F.col("a"), 0)["first_at"], F.get(F.col("a"), 1)["last_at"]).alias("downtime_s"),
    )
    return out


RESTART_REPORT_SQL = r"""
WITH pa AS (
  SELECT run_id, attempt, min(logged_at) AS first_at, max(logged_at) AS last_at, min(epoch) AS min_epoch
  FROM step_log GROUP BY 1, 2),
ra AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC) AS rk FROM pa),
rep AS (
  SELECT run_id, count(*) FILTER (WHERE k > 1) AS repeated_steps
  FROM (SELECT run_id, epoch, step, count(DISTINCT attempt) AS k FROM step_log GROUP BY 1, 2, 3) GROUP BY 1)
SELECT a.run_id, a.attempt AS attempts, a.min_epoch AS resumed_epoch, coalesce(rep.repeated_steps, 0) AS repeated_steps,
  (epoch_us(a.first_at) - epoch_us(b.last_at)) / 1e6 AS downtime_s
FROM ra a JOIN ra b ON a.run_id = b.run_id AND a.rk = 1 AND b.rk = 2
LEFT JOIN rep ON rep.run_id = a.run_id
WHERE a.attempt >= 2"""


def stalled_runs(spark: SparkSession, data_dir: str, idle_hours: float = 1.0) -> DataFrame:
    """Runs that never ended and have logged nothing for more than ``idle_hours``.

    The reference time is the latest ``logged_at`` in the step log, a single
    scalar aggregate.
    """
    steps = read_table(spark, data_dir, "step_log")
    ref = steps.agg(F.unix_micros(F.max("logged_at")).alias("ref")).first()["ref"]
    per_run = steps.groupBy("run_id").agg(
        F.max("logged_at").alias("last_logged"),
        F.max(F.struct("attempt", "epoch", "step")).alias("latest"),
    )
    runs = read_table(spark, data_dir, "training_runs").where(F.col("ended_at").isNull())
    j = runs.join(per_run, "run_id", "left")
    last_seen = F.coalesce(F.col("last_logged"), F.col("started_at"))
    ref_col = F.timestamp_micros(F.lit(ref).cast("long"))
    j = j.select(
        "run_id", norm_text("status").alias("status"), last_seen.alias("last_seen"),
        F.col("latest.epoch").alias("last_epoch"), F.col("latest.step").alias("last_step"),
        (seconds_between(ref_col, last_seen) / 3600.0).alias("idle_h"),
    )
    if ref is None:
        return j.limit(0)
    return j.where(F.col("idle_h") > idle_hours)


STALLED_RUNS_SQL = r"""
WITH ref AS (SELECT max(logged_at) AS ref FROM step_log),
pr AS (
  SELECT run_id, max(logged_at) AS last_logged, arg_max(epoch, attempt * 1e12 + epoch * 1e6 + step) AS last_epoch,
    arg_max(step, attempt * 1e12 + epoch * 1e6 + step) AS last_step
  FROM step_log GROUP BY 1),
j AS (
  SELECT t.run_id, lower(regexp_replace(t.status, '^\s+|\s+$', '', 'g')) AS status,
    coalesce(pr.last_logged, t.started_at) AS last_seen, pr.last_epoch, pr.last_step,
    (epoch_us(ref.ref) - epoch_us(coalesce(pr.last_logged, t.started_at))) / 3600e6 AS idle_h
  FROM training_runs t CROSS JOIN ref LEFT JOIN pr USING (run_id) WHERE t.ended_at IS NULL)
SELECT * FROM j WHERE idle_h > 1"""


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether workers received even shares of every global batch, per run and attempt."""
    steps = read_table(spark, data_dir, "step_log").dropDuplicates(
        ["run_id", "attempt", "epoch", "step", "worker"]
    )
    per_step = steps.groupBy("run_id", "attempt", "epoch", "step").agg(
        (F.max("n") - F.min("n")).alias("spread"), F.sum("n").alias("rows")
    )
    s = per_step.groupBy("run_id", "attempt").agg(
        F.count("*").alias("steps"),
        F.sum("rows").cast("long").alias("rows"),
        F.max("spread").cast("int").alias("max_spread"),
        F.count_if(F.col("spread") > 1).alias("uneven_steps"),
    )
    workers = steps.groupBy("run_id", "attempt").agg(F.count_distinct("worker").alias("workers"))
    return s.join(workers, ["run_id", "attempt"]).select(
        "run_id", "attempt", "steps", "workers", "rows", "max_spread", "uneven_steps"
    )


SHARD_BALANCE_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM step_log),
ps AS (SELECT run_id, attempt, epoch, step, max(n) - min(n) AS spread, sum(n) AS rows FROM s GROUP BY 1, 2, 3, 4),
w AS (SELECT run_id, attempt, count(DISTINCT worker) AS workers FROM s GROUP BY 1, 2)
SELECT ps.run_id, ps.attempt, count(*) AS steps, w.workers, CAST(sum(rows) AS BIGINT) AS rows,
  CAST(max(spread) AS INTEGER) AS max_spread, count(*) FILTER (WHERE spread > 1) AS uneven_steps
FROM ps JOIN w USING (run_id, attempt) GROUP BY ps.run_id, ps.attempt, w.workers"""


def divergence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose logged loss became null or NaN, with the first step and worker where it happened."""
    k = kept_steps(spark, data_dir).withColumn("bad", ~_loss_ok())
    agg = k.groupBy("run_id").agg(
        F.count_if("bad").alias("bad_rows"),
        F.count("*").alias("_all"),
        F.min(F.when(F.col("bad"), F.struct("epoch", "step", "worker"))).alias("first"),
    ).where(F.col("bad_rows") > 0)
    return agg.select(
        "run_id", "bad_rows", F.col("first.epoch").alias("first_epoch"), F.col("first.step").alias("first_step"),
        F.col("first.worker").alias("first_worker"), (F.col("bad_rows") / F.col("_all")).alias("share"),
    )


DIVERGENCE_ALERTS_SQL = "WITH" + KEPT_SQL + """,
b AS (SELECT *, (loss_sum IS NULL OR isnan(loss_sum)) AS bad FROM kept),
f AS (
  SELECT run_id, epoch, step, worker FROM b WHERE bad
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch, step, worker) = 1)
SELECT b.run_id, count(*) FILTER (WHERE bad) AS bad_rows, any_value(f.epoch) AS first_epoch,
  any_value(f.step) AS first_step, any_value(f.worker) AS first_worker,
  count(*) FILTER (WHERE bad) / count(*) AS share
FROM b JOIN f USING (run_id) GROUP BY b.run_id"""


def epoch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock time and throughput of every epoch of every run."""
    k = kept_steps(spark, data_dir)
    e = k.groupBy("run_id", "epoch").agg(
        F.min("logged_at").alias("started"), F.max("logged_at").alias("finished"),
        F.sum("n").cast("long").alias("images"),
    )
    runs = read_table(spark, data_dir, "training_runs").select("run_id", "nodes")
    j = e.join(runs, "run_id", "left").withColumn("seconds", seconds_between("finished", "started"))
    return j.select(
        "run_id", "epoch", "nodes", "started", "finished", "seconds", "images",
        F.when(F.col("seconds") != 0, F.col("images") / F.col("seconds")).alias("images_per_s"),
    )


EPOCH_DURATIONS_SQL = "WITH" + KEPT_SQL + """,
e AS (
  SELECT run_id, epoch, min(logged_at) AS started, max(logged_at) AS finished, CAST(sum(n) AS BIGINT) AS images
  FROM kept GROUP BY 1, 2)
SELECT e.run_id, e.epoch, t.nodes, e.started, e.finished,
  (epoch_us(e.finished) - epoch_us(e.started)) / 1e6 AS seconds, e.images,
  CASE WHEN epoch_us(e.finished) <> epoch_us(e.started)
       THEN e.images / ((epoch_us(e.finished) - epoch_us(e.started)) / 1e6) END AS images_per_s
FROM e LEFT JOIN training_runs t USING (run_id)"""
