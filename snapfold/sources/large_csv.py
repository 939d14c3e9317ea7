"""CSV files of any size, each read by many tasks.

Spark reads a CSV file whose quoted fields hold line breaks in one task, since
a task that starts in the middle can't know whether it starts within quotes.
Here every file is read as lines, which Spark splits freely. A first pass
counts the quotes of each split. Their running total, one number per split,
says which splits start within quotes. Lines are then joined to records inside
each split, and the few records that cross from one split to the next are put
together from their parts.
"""

from __future__ import annotations

import csv
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.storage import CSV_READ_OPTIONS

# Ship this module's functions with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPTIONS = {**CSV_READ_OPTIONS, "lineSep": "\n"}


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray]]:
    """(split, its next lines, quotes in each) for lines that arrive in file order."""
    for batch in batches:
        lines, files, starts = batch.column("value"), batch.column("file"), batch.column("split").to_numpy()
        codes = pc.dictionary_encode(files).indices.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        quotes = pc.count_substring(lines, '"').to_numpy()
        for low, high in itertools.pairwise([0, *cuts.tolist(), len(lines)]):
            if high > low:
                yield (files[low].as_py(), int(starts[low])), lines.slice(low, high - low), quotes[low:high]


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per split: whether its quotes are odd in number, and whether some line ends after an even or odd number."""
    found: dict[tuple[str, int], list] = {}
    for split, lines, quotes in _runs(batches):
        row = found.setdefault(split, [0, False, False, lines[0].as_py() if split[1] == 0 else None])
        total = (row[0] + np.cumsum(quotes)) % 2
        row[:3] = int(total[-1]), row[1] or bool((total == 0).any()), row[2] or bool((total == 1).any())
    rows = [(*split, *row) for split, row in found.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], names=["file", "split", "odd", "after_even", "after_odd", "header"])


def _records(opened: dict[tuple[str, int], int | None]):
    """Joins lines to records. ``opened``: for splits that start within quotes, the split where that record began."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, inside, waiting, began, skip = None, 0, [], None, False

        def batch(texts: pa.Array, key: int | None = None) -> pa.RecordBatch:
            n = len(texts)
            columns = [pa.array([now[0]] * n, pa.string()), pa.array([key] * n, pa.int64()), pa.array([now[1]] * n, pa.int64()), texts.cast(pa.string())]
            return pa.RecordBatch.from_arrays(columns, names=["file", "began", "split", "record"])

        def rest() -> Iterator[pa.RecordBatch]:
            """The record that is still open where a split ends."""
            if waiting:
                yield batch(pa.array(["\n".join(waiting)]), now[1] if began is None else began)

        for split, lines, quotes in _runs(batches):
            if split != now:
                yield from rest()
                now, began, waiting = split, opened.get(split), []
                inside, skip = int(began is not None), split[1] == 0
            total = (inside + np.cumsum(quotes)) % 2
            inside = int(total[-1])
            ends = np.flatnonzero(total == 0)
            if not len(ends):
                waiting += lines.to_pylist()
                continue
            first = "\n".join([*waiting, *lines.slice(0, ends[0] + 1).to_pylist()])
            if not skip:
                yield batch(pa.array([first]), began)
            skip, began = False, None
            starts = ends[:-1] + 1
            single = starts == ends[1:]
            yield batch(lines.take(pa.array(starts[single])))
            yield batch(pa.array(["\n".join(lines.slice(a, b - a + 1).to_pylist()) for a, b in zip(starts[~single], ends[1:][~single])], pa.string()))
            waiting = lines.slice(ends[-1] + 1).to_pylist()
        yield from rest()

    return join


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the CSV files at ``path``, with the columns of ``schema`` found by each file's header.

    Fields with commas, quotes or line breaks are quoted, and a quote inside is
    doubled. An unquoted empty field is NULL, a quoted one the empty string. A
    column that a file lacks is NULL. Lines end with a line feed, or with a
    carriage return and a line feed if the header does. Empty lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    splits = lines.mapInArrow(_survey, "file string, split long, odd long, after_even boolean, after_odd boolean, header string").collect()
    headers: dict[str, list[str]] = {}
    opened: dict[tuple[str, int], int | None] = {}
    inside, began = False, None
    for r in sorted(splits, key=lambda r: (r["file"], r["split"])):
        if r["header"] is not None:
            headers.setdefault(r["header"], []).append(r["file"])
            inside, began = False, None
        if inside:
            opened[r["file"], r["split"]] = began
        if not inside or r["after_odd"]:  # a record ends here, so the one left open began here
            began = r["split"]
        inside = inside != bool(r["odd"])

    found = lines.mapInArrow(_records(opened), "file string, began long, split long, record string")
    parts = found.where("began is not null").groupBy("file", "began").agg(F.array_sort(F.collect_list(F.struct("split", "record"))).alias("parts"))
    records = found.where("began is null").select("file", "record").unionByName(parts.select("file", F.array_join("parts.record", "\n").alias("record")))
    out = spark.createDataFrame([], schema)
    for header, files in headers.items():
        names = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]), [])
        kinds = ", ".join(f"`{n}` {schema[n].dataType.simpleString()}" if n in schema.names else f"_{i} string" for i, n in enumerate(names))
        rows = records if len(headers) == 1 else records.where(F.col("file").isin(files))
        text = F.regexp_replace("record", "\r$", "") if header.endswith("\r") else F.col("record")
        rows = rows.select(text.alias("record")).where("record != ''").select(F.from_csv("record", kinds, _OPTIONS).alias("r"))
        out = out.unionByName(rows.select(*[(F.col("r")[f.name] if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]))
    return out
