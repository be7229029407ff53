"""Streaming scoring, monitoring, mini-batch k-means and incremental ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import invalid_reason
from centroidal.operators.assign import assign
from centroidal.operators.snapshots import load_set, load_set_frame, resolve_iteration
from centroidal.plans.common import output_path, resolve_run, snapshots, with_line_vector
from centroidal.schema import VECTOR_ORDER
from centroidal.session import path_status
from centroidal.sources.curated import merge_lines, read_curated
from centroidal.sources.lines import file_date
from centroidal.streaming.source import checkpoint_for, drain, table_stream

SCORE_COLUMNS = ["file_path", "line_no", "landed_at", "cluster_id", "sq_dist"]


def _append(df: DataFrame, path: str, checkpoint: str):
    """Exactly-once append of a stream to parquet files (the sink keeps a commit log)."""
    return (
        df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start(path)
    )


def _complete(df: DataFrame, path: str, checkpoint: str):
    """A running aggregate whose full current result is appended per batch.

    The counts live in the checkpointed state store, so a restart resumes
    them. Each batch appends its whole result tagged with the batch id;
    readers take the latest batch (see :func:`_latest`). A replayed batch
    appends the same rows again, which the reader removes, and nothing
    already written is ever deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(int(batch_id))).write.mode("append").parquet(path)

    return (
        df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )


def _latest(spark: SparkSession, path: str, columns) -> DataFrame:
    """The rows of the latest batch appended by :func:`_complete`, once each."""
    stored = spark.read.parquet(path)
    last = stored.agg(F.max("_batch")).first()[0]
    return stored.filter(F.col("_batch") == last).select(*columns).dropDuplicates()


def far_designs(designs: DataFrame, centroids: list, threshold: float) -> DataFrame:
    """``designs`` farther than ``threshold`` (squared) from all centroids, with the nearest one.

    Spark would move a plain filter before the assignment and put the parsing of the line
    in place of each use of a coordinate. It moves nothing past the two generators.
    """
    kept = [c for c in designs.columns if c != "features"]
    parsed = designs.select(*kept, F.explode(F.array("features")).alias("features"))
    far = F.when(F.col("sq_dist") > F.lit(float(threshold)), F.array(F.struct("cluster_id", "sq_dist")))
    return assign(parsed, centroids).select(*kept, F.explode(far).alias("_far")).select(*kept, "_far.*")


def _fixed_set(spark: SparkSession, data_dir: str, run_id: str | None) -> list:
    snaps = snapshots(spark, data_dir)
    return load_set(snaps, resolve_run(snaps, run_id))


def stream_score_lines(spark: SparkSession, data_dir: str, run_id: str | None = None,
                       output: str | None = None, checkpoint: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score landed lines as they arrive against a set fixed at start.

    Valid lines go to ``output/scored`` with their nearest centroid, invalid
    ones to ``output/quarantine`` with the reason; both sinks are exactly once.
    """
    base = output_path(spark, output, "stream-score")
    ck = checkpoint_for(spark, checkpoint, "stream-score")
    cents = _fixed_set(spark, data_dir, run_id)
    lines = table_stream(spark, data_dir, source, max_files_per_trigger)
    scored = assign(with_line_vector(lines), cents).select(*SCORE_COLUMNS)
    bad = lines.withColumn("reason", invalid_reason("value")).filter(F.col("reason").isNotNull())
    q1 = _append(scored, f"{base}/scored", f"{ck}/scored")
    q2 = _append(bad, f"{base}/quarantine", f"{ck}/quarantine")
    drain(q1)
    drain(q2)
    return spark.read.parquet(f"{base}/scored").select(*SCORE_COLUMNS)


def stream_distance_alerts(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           threshold: float = 2500.0, output: str | None = None,
                           checkpoint: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit, once each, every landed design farther than ``threshold`` (squared)
    from all centroids of a fixed set."""
    base = output_path(spark, output, "stream-alerts")
    ck = checkpoint_for(spark, checkpoint, "stream-alerts")
    cents = _fixed_set(spark, data_dir, run_id)
    lines = table_stream(spark, data_dir, source, max_files_per_trigger)
    alerts = far_designs(with_line_vector(lines), cents, threshold).select(
        "file_path", "line_no", "landed_at", "site", "cluster_id", "sq_dist")
    drain(_append(alerts, base, ck))
    return spark.read.parquet(base).select("file_path", "line_no", "landed_at", "site", "cluster_id", "sq_dist")


def stream_cluster_counts(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          output: str | None = None, checkpoint: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of valid landed lines per site and cluster of a fixed set."""
    base = output_path(spark, output, "stream-cluster-counts")
    ck = checkpoint_for(spark, checkpoint, "stream-cluster-counts")
    cents = _fixed_set(spark, data_dir, run_id)
    lines = table_stream(spark, data_dir, source, max_files_per_trigger)
    counts = assign(with_line_vector(lines), cents).groupBy("site", "cluster_id").agg(
        F.count(F.lit(1)).alias("lines"))
    drain(_complete(counts, base, ck))
    return _latest(spark, base, ["site", "cluster_id", "lines"])


def stream_invalid_line_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                               checkpoint: str | None = None, source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of invalid landed lines per site and reason; each invalid
    line is also written to ``output/quarantine``."""
    base = output_path(spark, output, "stream-invalid")
    ck = checkpoint_for(spark, checkpoint, "stream-invalid")
    lines = table_stream(spark, data_dir, source, max_files_per_trigger)
    bad = lines.withColumn("reason", invalid_reason("value")).filter(F.col("reason").isNotNull())
    q1 = _complete(bad.groupBy("site", "reason").agg(F.count(F.lit(1)).alias("lines")),
                   f"{base}/counts", f"{ck}/counts")
    q2 = _append(bad, f"{base}/quarantine", f"{ck}/quarantine")
    drain(q1)
    drain(q2)
    return _latest(spark, f"{base}/counts", ["site", "reason", "lines"])


def stream_daily_site_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                             checkpoint: str | None = None, source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid lines per file date (from the path) and site; late files update old days.

    No watermark: the state is one count per day and site, and a day stays
    open for files that land after it.
    """
    base = output_path(spark, output, "stream-daily")
    ck = checkpoint_for(spark, checkpoint, "stream-daily")
    lines = table_stream(spark, data_dir, source, max_files_per_trigger)
    valid = lines.filter(invalid_reason("value").isNull()).withColumn("day", file_date(F.col("file_path")))
    counts = valid.groupBy("day", "site").agg(F.count(F.lit(1)).alias("valid_lines"))
    drain(_complete(counts, base, ck))
    return _latest(spark, base, ["day", "site", "valid_lines"])


def stream_minibatch_centroids(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               decay: float = 1.0, output: str | None = None,
                               checkpoint: str | None = None, source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming k-means: each micro-batch moves the centroids towards its lines.

    Starting from a run's latest complete set (with its stored sizes as
    weights), each batch assigns its valid lines, then every centroid becomes
    the weighted mean of its old position (weight ``decay * n``) and its new
    members. State version ``batch_id`` is written under ``output/state`` and
    derived from the latest earlier version, so a replayed batch gives the
    same state. Returns the latest state: ``cluster_id, n, centroid, batches``.
    """
    base = output_path(spark, output, "stream-minibatch")
    ck = checkpoint_for(spark, checkpoint, "stream-minibatch")
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    state_path = f"{base}/state"
    start = load_set_frame(snaps, run).select(
        "cluster_id", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("weight"), "centroid",
        F.lit(-1).alias("batch"))
    width = len(VECTOR_ORDER)

    def read_state(before: int | None):
        exists = path_status(spark, state_path) != "missing"
        stored = spark.read.parquet(state_path) if exists else None
        if stored is None or (before is not None and stored.filter(F.col("batch") < before).first() is None):
            stored = start
        if before is not None:
            stored = stored.filter(F.col("batch") < before)
        last = stored.agg(F.max("batch")).first()[0]
        rows = stored.filter(F.col("batch") == last).collect()
        by_id = {}
        for r in rows:
            by_id.setdefault(r["cluster_id"], r)
        return [by_id[j] for j in sorted(by_id)]

    def step(batch: DataFrame, batch_id: int) -> None:
        state = read_state(batch_id)
        cents = [list(r["centroid"]) for r in state]
        sums = assign(with_line_vector(batch), cents).groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("m"),
            *[F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(width)],
        ).collect()
        by = {r["cluster_id"]: r for r in sums}
        rows = []
        for r in state:
            j, w, c = r["cluster_id"], float(r["weight"]) * decay, list(r["centroid"])
            got = by.get(j)
            if got is not None and got["m"] > 0:
                total = w + got["m"]
                c = [(c[i] * w + got[f"s{i}"]) / total for i in range(width)]
                w = total
            rows.append((j, w, c, int(batch_id)))
        spark.createDataFrame(rows, "cluster_id int, weight double, centroid array<double>, batch int") \
            .coalesce(1).write.mode("append").parquet(state_path)

    lines = table_stream(spark, data_dir, source, max_files_per_trigger)
    drain(lines.writeStream.option("checkpointLocation", ck).foreachBatch(step)
          .trigger(availableNow=True).start())
    state = read_state(None)
    return spark.createDataFrame(
        [(r["cluster_id"], float(r["weight"]), list(r["centroid"]), int(r["batch"])) for r in state],
        "cluster_id int, n double, centroid array<double>, batches int")


def ingest_landed_files(spark: SparkSession, data_dir: str, output: str | None = None,
                        checkpoint: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental ingest into a curated design table keyed by (file_path, line_no).

    Each batch rewrites only the files that it brings; a later delivery replaces its
    whole file, and invalid lines go to the table's quarantine (see
    :mod:`centroidal.sources.curated`). Progress lies in ``checkpoint``, so a restart
    loads nothing twice. Returns the curated table in ``output``.
    """
    base = output_path(spark, output, "ingest")
    lines = table_stream(spark, data_dir, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch, base)

    drain(lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_for(spark, checkpoint, "ingest"))
          .trigger(availableNow=True).start())
    return read_curated(spark, base)
