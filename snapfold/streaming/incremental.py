"""Streaming ingest: fold each landed snapshot file into the current-state table.

Landed files are read as a file stream with a declared schema. Each
micro-batch (one or more files) is folded into the latest committed table and
committed as a new table version. Spark doesn't promise to hand files over in
arrival order (landed_at, then batch_file, then position), so every version
keeps, per id, the arrival of the last record applied and of the one that
named it. A record that comes late to the stream but landed earlier overwrites
nothing, and the table doesn't depend on how files fall into micro-batches.

Exactly-once application: ``foreachBatch`` may run a batch again after a
failure, so every version records the stream and micro-batch that produced it,
and which records have been applied so far. A batch that the same stream
already committed is skipped. A record applied before, by any stream, is
dropped, so a file landed twice counts once, and a file split over
micro-batches is applied whole. Batch jobs may write the same table in between.
The state is the table itself; no state store is needed, and no watermark,
since keys never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapfold import schemas, storage
from snapfold.functions import format_iso_fixed
from snapfold.operators.upsert import fold_by_arrival
from snapfold.plans import common
from snapfold.sources.api_pages import parse_api_pages, records_of
from snapfold.sources.tables import table_path

# Records applied up to a version: bit ``position % 64`` of ``seen`` in block ``position // 64``.
_APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("seen", T.LongType()),
    ]
)
_ARRIVAL = T.StructType([T.StructField("landed_at", T.TimestampType()), T.StructField("batch_file", T.StringType()), T.StructField("position", T.IntegerType())])
# Per id: arrival of the record that named it and of the last one applied.
_ARRIVALS_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("named", _ARRIVAL), T.StructField("last", _ARRIVAL)])
# Landed files folded at a time unless a caller sets another number.
FILES_PER_TRIGGER = 1000

# Landed pages that loaded nothing (error objects, invalid JSON), kept with each version.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("records", T.IntegerType()),
        T.StructField("error_code", T.IntegerType()),
    ]
)


def stream_commits(table: storage.VersionedTable) -> list[dict]:
    """Commit records of all streaming batches, oldest first."""
    log = table.commits()
    if log is None:
        return []
    return [r.asDict() for r in log.filter("stream is not null").orderBy("version").collect()]


def _kept_with(table: storage.VersionedTable, commits: list[dict], name: str, schema: T.StructType) -> DataFrame:
    """A side dataset of all given versions together; empty without versions."""
    paths = [f"{c['path']}/{name}" for c in commits]
    reader = table.spark.read.schema(schema)
    return reader.parquet(*paths) if paths else table.spark.createDataFrame([], schema)


def read_quarantine(table: storage.VersionedTable) -> DataFrame:
    """Pages that streaming batches rejected, over all versions."""
    return _kept_with(table, stream_commits(table), "quarantine", QUARANTINE_SCHEMA)


def apply_batch(
    table: storage.VersionedTable,
    initial: DataFrame,
    records: DataFrame,
    batch_id: int,
    rejected: DataFrame | None = None,
    stream: str = "default",
) -> bool:
    """Fold one micro-batch of landed records into ``table``; False when skipped.

    ``stream`` identifies the streaming query across restarts. ``rejected``
    pages of the batch are committed with the same version, so they too are
    recorded exactly once.
    """
    commits = stream_commits(table)
    if any(c["stream"] == stream and c["batch_id"] >= batch_id for c in commits):
        return False
    if rejected is None:
        rejected = table.spark.createDataFrame([], QUARANTINE_SCHEMA)

    applied = _kept_with(table, commits[-1:], "applied", _APPLIED_SCHEMA)
    block, bit = F.floor(F.col("position") / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("position", F.lit(64)))
    fresh = (
        records.dropDuplicates(["batch_file", "position"])
        .withColumns({"block": block, "_bit": bit})
        .join(applied, ["batch_file", "block"], "left")
        .where(F.coalesce(F.col("seen").bitwiseAND(F.col("_bit")), F.lit(0)) == 0)
        .drop("seen")
        .checkpoint()
    )
    new = fresh.groupBy("batch_file", "block").agg(F.bit_or("_bit").alias("seen"))
    files = fresh.select("batch_file").distinct().join(applied, "batch_file", "left_anti")
    metrics = {"records": fresh.count(), "files": files.count()}

    batch = common.landed_batch(fresh).withColumn("ingested_at", format_iso_fixed("landed_at"))
    stored = table.latest(refresh=True) is not None
    rows_in, arrivals_in = table.touched_by(batch), table.touched_by(batch, "arrivals")
    current = table.read(schemas.RAW_SCHEMA, touched=rows_in) if stored else initial
    if table.parts("arrivals"):
        arrivals = table.read(_ARRIVALS_SCHEMA, "arrivals", touched=arrivals_in)
    else:  # written whole with the last streaming batch, if there was one
        arrivals = _kept_with(table, commits[-1:], "arrivals", _ARRIVALS_SCHEMA)
    updated, arrivals = fold_by_arrival(current, arrivals, batch)
    extras = {
        "applied": applied.unionByName(new).groupBy("batch_file", "block").agg(F.bit_or("seen").alias("seen")),
        "quarantine": rejected.select(*QUARANTINE_SCHEMA.fieldNames()),
    }
    changed = {"data": (updated.select(*schemas.RAW_COLUMNS), rows_in), "arrivals": (arrivals, arrivals_in)}
    table.write_touched(changed, batch_id=batch_id, extras=extras, stream=stream, metrics=metrics)
    return True


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a streaming query with its checkpoint; a new checkpoint has a new id."""
    return spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]


def stream_versions(table: storage.VersionedTable) -> DataFrame:
    """One row per streaming batch that applied records.

    Columns: batch_id, version, files (first applied in this batch), records
    applied, and table_rows after it. All come from the table's commit log.
    """
    rows = [
        (c["batch_id"], c["version"], c["metrics"]["files"], c["metrics"]["records"], c["metrics"]["rows"])
        for c in stream_commits(table)
        if c["metrics"]["records"]
    ]
    return table.spark.createDataFrame(rows, "batch_id long, version long, files long, records long, table_rows long")


def start_incremental_ingest(
    spark: SparkSession,
    landing: str,
    table_root: str,
    initial: DataFrame,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    glob: str | None = None,
) -> StreamingQuery:
    """Start the stream over the Parquet files under ``landing``.

    Runs until every file present is processed (``availableNow``); rerun it
    to pick up files landed since. ``checkpoint`` keeps the stream's progress
    across stops and restarts.
    """
    common.use_utc(spark)
    reader = spark.readStream.schema(schemas.SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(landing)
    table = storage.VersionedTable(spark, table_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_batch(table, initial, batch, batch_id, stream=stream_identity(spark, checkpoint))

    return (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_incremental_ingest(
    spark: SparkSession,
    landing: str,
    table_root: str,
    initial: DataFrame,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    glob: str | None = None,
) -> DataFrame:
    """Process every landed file, then return the latest committed table."""
    query = start_incremental_ingest(
        spark, landing, table_root, initial, checkpoint, files_per_trigger, glob
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    table = storage.VersionedTable(spark, table_root)
    return table.read(schemas.RAW_SCHEMA) if table.exists() else initial


def fold_pages(pages: DataFrame, table_root: str, initial: DataFrame, checkpoint: str) -> StreamingQuery:
    """Start folding a stream of raw API pages (file_name, landed_at, body) into the current-state table.

    Pages that are not JSON arrays of objects load nothing and are kept in the
    version's ``quarantine`` list. Records are folded exactly as for landed
    snapshot files.
    """
    spark = pages.sparkSession
    common.use_utc(spark)
    table = storage.VersionedTable(spark, table_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_api_pages(batch).checkpoint()  # read for the records, for their positions and for the quarantine
        records = records_of(parsed).withColumnRenamed("file_name", "batch_file")
        rejected = parsed.filter(F.col("status") != "ok").drop("parsed")
        apply_batch(table, initial, records, batch_id, rejected, stream_identity(spark, checkpoint))

    return (
        pages.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_page_stream(
    spark: SparkSession,
    landing: str,
    table_root: str,
    initial: DataFrame,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    glob: str = "*.json",
) -> StreamingQuery:
    """Stream raw landed API page files (JSON bodies) into the current-state table.

    Each file is one row (``wholetext``); its modification time stands for
    its arrival.
    """
    reader = spark.readStream.option("wholetext", "true").option("pathGlobFilter", glob).option("maxFilesPerTrigger", files_per_trigger)
    pages = reader.text(landing).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
    return fold_pages(pages, table_root, initial, checkpoint)


def _landing(folder: str, name: str) -> str:
    """A pattern that only one stored table fits: Spark then streams a file as well as a folder."""
    return table_path(folder, name).removesuffix("t") + "[t]"


def _stream_tables(spark: SparkSession, folder: str) -> tuple[storage.VersionedTable, DataFrame]:
    """Stream the landed records of ``folder`` into its stored table, under a fresh folder.

    The landed records are the ``market_snapshots`` table, one file or a
    folder of many; a missing table fails the job.
    """
    common.use_utc(spark)
    run = storage.new_run_folder(spark, "stream")
    common.snapshots(spark, folder)  # fails when there is nothing to read
    final = run_incremental_ingest(
        spark,
        landing=_landing(folder, "market_snapshots"),
        table_root=f"{run}/coins",
        initial=common.coins(spark, folder),
        checkpoint=f"{run}/checkpoint",
    )
    return storage.VersionedTable(spark, f"{run}/coins"), final


def incremental_ingest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after streaming every landed record into it."""
    return _stream_tables(spark, folder)[1]


def stream_versions_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The committed batches of a stream over the landed records."""
    return stream_versions(_stream_tables(spark, folder)[0])


def page_stream_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after streaming every landed API page into it; a missing table fails the job."""
    common.use_utc(spark)
    run = storage.new_run_folder(spark, "pages")
    initial = common.coins(spark, folder)
    common.api_pages(spark, folder)  # fails when there is nothing to read
    pages = spark.readStream.schema(schemas.API_PAGES_SCHEMA).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(_landing(folder, "api_pages"))
    query = fold_pages(pages, f"{run}/coins", initial, f"{run}/checkpoint")
    query.awaitTermination()
    table = storage.VersionedTable(spark, f"{run}/coins")
    return table.read(schemas.RAW_SCHEMA) if table.exists() else initial
