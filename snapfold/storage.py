"""Versioned tables on plain files, CSV exports and per-stage audits.

A ``VersionedTable`` is a folder holding immutable versions plus a commit
log. A write puts the new version in its own, never reused folder and only
then appends one record to the log, so readers (who resolve the latest
committed version through the log) see the old table or the new one, never
a partial write. Nothing is ever deleted or overwritten in place: a failed
or repeated attempt leaves an orphan folder that no commit points to. The
design assumes one writer per table at a time.

A large table is kept in buckets by a hash of its ids. A write that changes some
ids puts only their buckets into its folder, and its version points to the
folders of earlier versions for all others.

Job outputs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("format", T.StringType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.LongType())),
    ]
)

# A table gets another bucket for every so many rows, up to the most it may have.
ROWS_PER_BUCKET = 1_000_000
MOST_BUCKETS = 4096
# Buckets are made anew once they hold this many times the rows meant for them.
OUTGROWN = 4

# Where the buckets of a version lie; an empty bucket has no row.
_PARTS_SCHEMA = "name string, of int, bucket int, path string, rows long"

# CSV dialect that reads back exactly what was written: quotes doubled, edge
# spaces kept, microsecond timestamps, nulls as empty unquoted fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "multiLine": "true",
}


# Reading back: an unquoted empty field is NULL and a quoted one the empty
# string, so the null token used on read must differ from "".
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def _missing_path(error: AnalysisException) -> bool:
    return (error.getCondition() or "") == "PATH_NOT_FOUND"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a SparkContext (Spark Connect) only have the setting.
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/snapfold/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Buckets:
    """The buckets that a batch touches: ``only`` these out of ``of``, or all of them if ``only`` is None."""

    of: int
    only: frozenset[int] | None = None


def _bucket(key: str, of: int) -> Column:
    return F.pmod(F.hash(key), F.lit(of))


def _replaced(part: Row, buckets: Buckets) -> bool:
    return buckets.only is None or part["bucket"] in buckets.only


class VersionedTable:
    """An append-only sequence of table versions with an atomic commit log.

    ``key`` and ``rows_per_bucket`` only matter to ``touched_by`` and ``write_touched``.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "id", rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/commits"
        self.key = key
        self.rows_per_bucket = rows_per_bucket
        self._known: dict | None = None
        self._known_parts: tuple[str, list[Row]] | None = None

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except AnalysisException as error:
            if _missing_path(error):
                return None
            raise

    def latest(self, refresh: bool = False) -> dict | None:
        """The newest commit record, or None when nothing was ever committed.

        The record this object last wrote or read is reused unless
        ``refresh`` is set; with one writer per table it is the newest.
        """
        if self._known is not None and not refresh:
            return self._known
        log = self.commits()
        if log is None:
            return None
        rows = log.orderBy(F.desc("version")).limit(1).collect()
        self._known = rows[0].asDict() if rows else None
        return self._known

    def exists(self) -> bool:
        return self.latest() is not None

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        fmt: str = "parquet",
        options: dict | None = None,
        extras: dict[str, DataFrame] | None = None,
        stream: str | None = None,
        metrics: dict[str, int] | None = None,
    ) -> str:
        """Write ``df`` as the next version and commit it; returns its folder.

        ``extras`` are side datasets committed together with the version
        (stored as Parquet next to the data). A streaming write names its
        ``stream``, since batch numbers only count within one. The commit record
        keeps ``metrics`` and the number of ``rows``, counted while they are written.
        A table kept in buckets stays so.
        """
        data = self.parts()
        if data and fmt == "parquet":
            return self.write_touched({"data": (df, Buckets(data[0]["of"]))}, batch_id, extras, stream, metrics)
        folder = self._new_folder()
        counted = Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(fmt).options(**(options or {})).save(f"{folder}/data")
        for name, extra in (extras or {}).items():
            extra.write.parquet(f"{folder}/{name}")
        return self._commit(folder, batch_id, fmt, stream, {**(metrics or {}), **counted.get})

    def _next_version(self) -> int:
        last = self.latest()
        return (last["version"] if last else 0) + 1

    def _new_folder(self) -> str:
        return f"{self.root}/versions/v{self._next_version():08d}-{uuid.uuid4().hex[:12]}"

    def _commit(self, folder: str, batch_id: int | None, fmt: str, stream: str | None, metrics: dict[str, int]) -> str:
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        record = (self._next_version(), folder, batch_id, fmt, now, stream, metrics)
        self.spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(self.log_path)
        self._known = dict(zip(_LOG_SCHEMA.fieldNames(), record))
        return folder

    def parts(self, name: str | None = "data") -> list[Row]:
        """Where the buckets of a dataset (of all, for None) lie in the latest version; none if it isn't kept in buckets."""
        last = self.latest()
        if last is None or "buckets" not in (last["metrics"] or {}):
            return []
        if self._known_parts is None or self._known_parts[0] != last["path"]:
            rows = self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{last['path']}/buckets").collect()
            self._known_parts = (last["path"], rows)
        return [p for p in self._known_parts[1] if name in (None, p["name"])]

    def touched_by(self, batch: DataFrame, name: str = "data") -> Buckets:
        """The buckets of a dataset that hold the ids of ``batch``.

        All of them while the dataset isn't kept in buckets yet, and when it has outgrown them.
        """
        last, parts = self.latest(), self.parts(name)
        rows = (last["metrics"] or {}).get("rows", 0) if last else 0
        wanted = min(MOST_BUCKETS, 1 + rows // self.rows_per_bucket)
        if not parts or wanted > OUTGROWN * parts[0]["of"]:
            return Buckets(wanted)
        of = parts[0]["of"]
        return Buckets(of, frozenset(r[0] for r in batch.select(_bucket(self.key, of)).distinct().collect()))

    def write_touched(
        self,
        changed: dict[str, tuple[DataFrame, Buckets]],
        batch_id: int | None = None,
        extras: dict[str, DataFrame] | None = None,
        stream: str | None = None,
        metrics: dict[str, int] | None = None,
    ) -> str:
        """Commit a version in which datasets have new rows in the buckets named with them.

        ``changed`` holds ``data`` and any side datasets with the same key. Each
        comes with all rows of its touched buckets. Other buckets, and datasets
        in buckets that ``changed`` doesn't name, stay as they are and are not
        rewritten. A table small enough for one bucket is written whole.
        """
        before = self.parts(None)
        if not before and all(buckets.of == 1 for _, buckets in changed.values()):
            sides = {name: df for name, (df, _) in changed.items() if name != "data"}
            return self.write(changed["data"][0], batch_id, extras={**sides, **(extras or {})}, stream=stream, metrics=metrics)

        folder = self._new_folder()
        parts = [p for p in before if p["name"] not in changed or not _replaced(p, changed[p["name"]][1])]
        for name, (df, buckets) in changed.items():
            # Rebalancing gives a bucket few files, and several tasks if it is large.
            rows = df.withColumn("_bucket", _bucket(self.key, buckets.of)).hint("rebalance", "_bucket")
            rows.write.partitionBy("_bucket").parquet(f"{folder}/{name}")
            written = self.spark.read.schema("_bucket int").parquet(f"{folder}/{name}").groupBy("_bucket").count()
            parts += [Row(name=name, of=buckets.of, bucket=r[0], path=folder, rows=r[1]) for r in written.collect()]
        for name, extra in (extras or {}).items():
            extra.write.parquet(f"{folder}/{name}")
        self.spark.createDataFrame(parts, _PARTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/buckets")
        counts = {"rows": sum(p["rows"] for p in parts if p["name"] == "data"), "buckets": changed["data"][1].of}
        self._commit(folder, batch_id, "parquet", stream, {**(metrics or {}), **counts})
        self._known_parts = (folder, parts)
        return folder

    def read(
        self, schema: T.StructType, name: str = "data", options: dict | None = None, touched: Buckets | None = None
    ) -> DataFrame:
        """The latest committed version (or one of its side datasets), or only its ``touched`` buckets."""
        last = self.latest()
        if last is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        parts = self.parts(name)
        if parts:
            paths = [f"{p['path']}/{name}/_bucket={p['bucket']}" for p in parts if touched is None or _replaced(p, touched)]
            return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        fmt = last["format"] if name == "data" else "parquet"
        reader = self.spark.read.schema(schema).format(fmt)
        if name == "data" and options:
            reader = reader.options(**options)
        return reader.load(f"{last['path']}/{name}")


def write_csv_export(table: VersionedTable, df: DataFrame) -> str:
    """Export ``df`` as UTF-8 CSV with a header, replacing the previous export."""
    return table.write(df, fmt="csv", options=CSV_OPTIONS)


def read_csv_export(table: VersionedTable, schema: T.StructType) -> DataFrame:
    """Read the latest CSV export back with its declared schema."""
    return table.read(schema, options=CSV_READ_OPTIONS)


AUDIT_STAGES = ["ingest", "clean", "enrich"]


def audit_table(spark: SparkSession, root: str, stage: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/audit/{stage}")


def write_audit(spark: SparkSession, root: str, stage: str, audit: DataFrame) -> str:
    """Persist one stage's audit, replacing that stage's previous audit only."""
    return audit_table(spark, root, stage).write(audit)


def read_audits(spark: SparkSession, root: str) -> DataFrame:
    """Every stage's latest audit: (stage, section, metric, value, detail)."""
    from snapfold.schemas import AUDIT_SCHEMA

    frames = []
    for stage in AUDIT_STAGES:
        table = audit_table(spark, root, stage)
        if table.exists():
            frames.append(
                table.read(AUDIT_SCHEMA).select(F.lit(stage).alias("stage"), "*")
            )
    if not frames:
        schema = T.StructType([T.StructField("stage", T.StringType()), *AUDIT_SCHEMA.fields])
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
