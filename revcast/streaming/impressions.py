"""Streaming jobs over arriving impression files.

Impressions arrive as Parquet files in a folder, in arrival order; some rows
are hours late and some carry wrong clocks.  None of these jobs uses an
event-time watermark: a late row must still land on its own date, and a
clock years ahead would otherwise move the watermark past every real row.
State is therefore keyed by date (a few thousand keys) except for id
de-duplication, whose state grows with the number of distinct ids and is
kept in the RocksDB state store.

Every job saves progress to a checkpoint folder (a fresh one under the
session's checkpoint root unless given), writes its result table
atomically from ``foreachBatch`` and can be stopped and restarted from the
same checkpoint without counting a row twice.  ``trigger_once=True`` processes
what is available and stops, which is how the jobs are run as batch catch-up;
with ``trigger_once=False`` the queries keep running every minute and the
job returns at once (None until the result table has been written).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.dates import date_key, utc_date
from revcast.operators import features as feat
from revcast.session import DEFAULT_SCHEMA, new_checkpoint_path
from revcast.sources import read_sources
from revcast.sources.tables import publish_folder
from revcast.sources.schemas import AD_LOG_SCHEMA


def _names_in(spark: SparkSession, path: str) -> list[str] | None:
    """Names in a folder; None if there is no such folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target) or not files.getFileStatus(target).isDirectory():
        return None
    return [f.getPath().getName() for f in files.listStatus(target)]


def impression_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Impression files arriving in ``folder`` as a stream with the declared schema.

    The table is the folder ``ad_log.parquet`` if there is one, with all its part
    files; else it is the file of that name and any ``ad_log-....parquet`` beside it.
    """
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = f"{folder}/ad_log.parquet"
    if _names_in(spark, table) is not None:
        return reader.parquet(table)
    return reader.option("pathGlobFilter", "{ad_log.parquet,ad_log-*.parquet}").parquet(folder)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream_writer, checkpoint: str, trigger_once: bool, spark: SparkSession | None = None):
    """Start a query; with ``spark`` given, its state lives in RocksDB.

    A query copies the session's settings when it starts (and its checkpoint
    remembers the state store), so the caller's setting is restored at once.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    if spark is None:
        return writer.start()
    previous = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, previous)


def _finish(spark: SparkSession, query, table: str) -> None:
    """Wait for a catch-up query and refresh ``table`` in this session.

    ``foreachBatch`` writes through a copy of the session, so this session
    drops its cached view of the table once the query has finished.
    """
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)


def _latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest completely written ``batch=N`` folder, of those with N under ``before`` if given."""
    numbers = [int(n[6:]) for n in _names_in(spark, folder) or [] if n.startswith("batch=")]
    for n in sorted((n for n in numbers if before is None or n < before), reverse=True):
        if "_SUCCESS" in (_names_in(spark, f"{folder}/batch={n}") or []):
            return f"{folder}/batch={n}"
    return None


def _write_result(spark: SparkSession, folder: str, table: str):
    """Writes each batch's whole result beside the checkpoint and points ``table`` at it."""

    def write(df: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        publish_folder(spark, table, path)

    return write


def _restore(spark: SparkSession, folder: str, table: str) -> None:
    """Register the newest saved result again where the catalog does not know ``table``."""
    if not spark.catalog.tableExists(table) and (latest := _latest_batch(spark, folder)):
        publish_folder(spark, table, latest)


def _result(spark: SparkSession, table: str) -> DataFrame | None:
    """The job's table; None while a continuous query has not yet written it."""
    return spark.table(table) if spark.catalog.tableExists(table) else None


def _run(
    spark: SparkSession, stream_writer, checkpoint: str, trigger_once: bool, table: str, rocksdb: bool = False
) -> None:
    """Start the query; with ``trigger_once`` wait for it and refresh ``table``."""
    query = _start(stream_writer, checkpoint, trigger_once, spark if rocksdb else None)
    if trigger_once:
        _finish(spark, query, table)


def daily_revenue_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str | None = None,
    table: str = f"{DEFAULT_SCHEMA}.stream_daily_revenue",
    files_per_batch: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Running revenue and row count per UTC day, late rows added to their own day."""
    stream = impression_stream(spark, folder, files_per_batch=files_per_batch)
    daily = stream.groupBy(utc_date("timestamp").alias("date")).agg(
        F.sum("net_value").alias("revenue"), F.count(F.lit(1)).alias("records")
    )
    cp = checkpoint or new_checkpoint_path(spark, "stream-daily-revenue")
    writer = daily.writeStream.outputMode("complete").foreachBatch(_write_result(spark, f"{cp}/result", table))
    _restore(spark, f"{cp}/result", table)
    _run(spark, writer, cp, trigger_once, table)
    return _result(spark, table)


def approx_impressions_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str | None = None,
    table: str = f"{DEFAULT_SCHEMA}.stream_approx_impressions",
    files_per_batch: int | None = None,
    trigger_once: bool = True,
    lg_config_k: int = 14,
) -> DataFrame:
    """Approximate distinct impression ids per UTC day; repeated deliveries never add.

    The state per day is a HyperLogLog sketch (exact for small days, about
    0.8% standard error with ``lg_config_k`` 14), so state stays bounded by
    the number of days however many impressions arrive.
    """
    stream = impression_stream(spark, folder, files_per_batch=files_per_batch)
    daily = (
        stream.select(utc_date("timestamp").alias("date"), "ad_impression_id")
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.hll_sketch_agg("ad_impression_id", lg_config_k).alias("ids"))
        .select("date", F.hll_sketch_estimate("ids").alias("impressions"))
    )
    cp = checkpoint or new_checkpoint_path(spark, "stream-approx-impressions")
    writer = daily.writeStream.outputMode("complete").foreachBatch(_write_result(spark, f"{cp}/result", table))
    _restore(spark, f"{cp}/result", table)
    _run(spark, writer, cp, trigger_once, table)
    return _result(spark, table)


def dedup_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str | None = None,
    table: str = f"{DEFAULT_SCHEMA}.stream_impressions_unique",
    files_per_batch: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Each impression id passed on once, with all columns of one of its rows.

    The ids seen so far are streaming state (RocksDB), kept across restarts
    by the checkpoint.  Each micro-batch lands in its own partition of an
    output folder kept beside the checkpoint, so a replayed batch replaces
    itself instead of adding rows, and ``table`` points at this run's folder.
    """
    cp = checkpoint or new_checkpoint_path(spark, "stream-dedup")
    output = f"{cp}/output"
    stream = impression_stream(spark, folder, files_per_batch=files_per_batch)
    unique = stream.dropDuplicates(["ad_impression_id"])
    columns = [f.name for f in AD_LOG_SCHEMA.fields]

    def land(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output)
        )
        publish_folder(spark, table, output, ["batch_id"])

    writer = unique.writeStream.outputMode("append").foreachBatch(land)
    if not spark.catalog.tableExists(table) and _names_in(spark, output):
        publish_folder(spark, table, output, ["batch_id"])
    _run(spark, writer, cp, trigger_once, table, rocksdb=True)
    result = _result(spark, table)
    return None if result is None else result.select(*columns)


def _add_by_day_and_device(previous: DataFrame | None, delta: DataFrame, columns: list[str]) -> DataFrame:
    """Per (date, device_type) sums of ``columns`` over the previous state and a batch's delta."""
    if previous is None:
        return delta
    both = previous.unionByName(delta)
    return both.groupBy("date", "device_type").agg(*[F.sum(c).alias(c) for c in columns])


def _state_sink(spark: SparkSession, snapshots: str, state_table: str, delta_of, columns: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = _latest_batch(spark, snapshots, before=batch_id)
        previous = spark.read.parquet(latest) if latest else None
        _write_result(spark, snapshots, state_table)(_add_by_day_and_device(previous, delta_of(batch), columns), batch_id)

    return merge


def forecast_features_stream(
    spark: SparkSession,
    folder: str,
    identities: DataFrame,
    sessions: DataFrame,
    checkpoint: str | None = None,
    table: str = f"{DEFAULT_SCHEMA}.stream_forecast_features",
    files_per_batch: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Keep the feature table current while impressions stream in.

    Two streaming queries read the impression files, both joined to each
    user's static device fan-out (identity rows x sessions per device):

    * revenue: each micro-batch sums ``net_value x copies`` per
      (date, device_type) and adds it to the previous batch's totals;
    * impressions: (impression id, date, device_type) triples are
      de-duplicated in the RocksDB state store, so each triple seen for the
      first time adds 1 to its (date, device_type).

    Per-batch work is proportional to the batch, not to the history.  Each
    batch writes a new snapshot of its small state table under the
    checkpoint folder (a replayed batch rewrites its own snapshot from the
    previous one, so nothing is counted twice) and points a catalog table at
    it.  ``table`` is a view joining the two state tables and adding the
    calendar columns.  Late rows add to their own date; nothing is dropped.
    """
    cp = checkpoint or new_checkpoint_path(spark, "stream-forecast-features")
    schema = table.rsplit(".", 1)[0]
    tag = hashlib.md5(cp.encode()).hexdigest()[:12]
    revenue_state = f"{schema}.stream_revenue_state_{tag}"
    impression_state = f"{schema}.stream_impression_state_{tag}"

    fanout, small = feat.sized_fanout(identities, sessions)
    if small:
        fanout = F.broadcast(fanout)
    stream = impression_stream(spark, folder, files_per_batch=files_per_batch)
    dated = stream.select("ad_impression_id", "user_id", date_key("timestamp").alias("date"), "net_value")
    joined = dated.join(fanout, "user_id", "left")

    revenue_rows = joined.select(
        "date", "device_type", (F.col("net_value") * F.coalesce("copies", F.lit(1))).alias("value")
    )

    def revenue_delta(batch: DataFrame) -> DataFrame:
        return batch.groupBy("date", "device_type").agg(
            F.sum("value").alias("revenue"), F.count("value").alias("valued"), F.count(F.lit(1)).alias("rows")
        )

    triples = (
        joined.where(F.col("ad_impression_id").isNotNull())
        .select("ad_impression_id", "date", "device_type")
        .dropDuplicates(["ad_impression_id", "date", "device_type"])
    )

    def impression_delta(batch: DataFrame) -> DataFrame:
        return batch.groupBy("date", "device_type").agg(F.count(F.lit(1)).alias("impressions"))

    day_and_device = "date string, device_type string"
    for state, name, sums in (
        (revenue_state, "revenue-state", "revenue double, valued bigint, rows bigint"),
        (impression_state, "impression-state", "impressions bigint"),
    ):
        _restore(spark, f"{cp}/{name}", state)
        if not spark.catalog.tableExists(state):
            path = f"{cp}/{name}/none-yet"
            spark.createDataFrame([], f"{day_and_device}, {sums}").write.mode("overwrite").parquet(path)
            publish_folder(spark, state, path)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {_feature_view_sql(revenue_state, impression_state)}")

    # The two queries run side by side; with trigger_once both are awaited.
    running = [
        (
            _start(
                revenue_rows.writeStream.foreachBatch(
                    _state_sink(spark, f"{cp}/revenue-state", revenue_state, revenue_delta, ["revenue", "valued", "rows"])
                ),
                f"{cp}/revenue",
                trigger_once,
            ),
            revenue_state,
        ),
        (
            _start(
                triples.writeStream.foreachBatch(
                    _state_sink(spark, f"{cp}/impression-state", impression_state, impression_delta, ["impressions"])
                ),
                f"{cp}/impressions",
                trigger_once,
                spark,
            ),
            impression_state,
        ),
    ]
    if trigger_once:
        for query, state in running:
            _finish(spark, query, state)
    return spark.table(table)


def _feature_view_sql(revenue_state: str, impression_state: str) -> str:
    d = "to_date(r.date)"
    return f"""
SELECT r.date, r.device_type,
       CASE WHEN r.valued > 0 THEN r.revenue END AS revenue,
       CAST(coalesce(i.impressions, 0) AS BIGINT) AS impressions,
       year({d}) AS year, month({d}) AS month, dayofmonth({d}) AS day,
       dayofweek({d}) AS dayofweek, weekofyear({d}) AS weekofyear,
       CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter'
            WHEN month({d}) IN (3, 4, 5) THEN 'Spring'
            WHEN month({d}) IN (6, 7, 8) THEN 'Summer'
            WHEN month({d}) IN (9, 10, 11) THEN 'Fall' END AS season
FROM {revenue_state} r
LEFT JOIN {impression_state} i ON r.date <=> i.date AND r.device_type <=> i.device_type"""


def _static(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    s = read_sources(spark, location, names=("ir_df", "qoe_df"))
    return s["ir_df"], s["qoe_df"]


def stream_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue and rows per UTC day over the impression files under ``location``."""
    return daily_revenue_stream(spark, location)


def stream_approx_impressions(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct impressions per UTC day over the impression files."""
    return approx_impressions_stream(spark, location)


def stream_impression_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Each impression id once over the impression files."""
    return dedup_stream(spark, location)


def stream_forecast_features(spark: SparkSession, location: str) -> DataFrame:
    """The feature table kept current over the impression files."""
    ir, qoe = _static(spark, location)
    return forecast_features_stream(spark, location, ir, qoe)
