"""Token shards in training order: fixed-length records at permuted places.

Documents are tokenised and joined into records of fixed length. A keyed
Feistel network over the record numbers gives each record its global slot. Its
domain is a power of four, so a number that falls outside the records walks on
through the network until it lands inside. Records are shuffled to their
shard, sorted by slot and written one after the other. Reading on from record
n therefore means seeking to n times the record size.

A shard is a file of little-endian unsigned 16-bit ids,
``numpy.memmap(path, "<u2").reshape(-1, record)``. Every record ends with the
end token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.packing import WordEncoder
from snapfold.llm.text import mix, worker_cache


def feistel(values: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1 applied to ``values``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = np.asarray(values, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for r in range(rounds):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + (r + 1) * 0xC2B2AE3D27D4EB4F) % (1 << 64))
            left, right = right, left ^ (mix(mix(right + salt) + salt) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def slot_of(number: Column, size: int, key: int) -> Column:
    """The slot of each record number."""
    return F.arrow_udf(lambda x: pa.array(feistel(x.to_numpy(zero_copy_only=False), size, key)), "long")(number)


def records(docs: DataFrame, tokenizer: str, record: int = 2048, end_id: int = 0, text: str = "text") -> DataFrame:
    """Token records: packed (zstd of record - 1 ids), tokens (before padding), ids_crc32.

    The texts of a task follow each other, each closed by ``end_id``, and are
    cut every record - 1 tokens. The last record of a task is filled up with
    ``end_id``. Null texts count as empty. Ids take two bytes and each record
    ends with a zero, so the tokenizer's ids must be below 65,536 and ``end_id``
    must be 0.
    """
    from tokenizers import Tokenizer

    if end_id != 0:
        raise ValueError(f"records end with id 0, not {end_id}")
    largest = max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0)
    if largest > 65_535:
        raise ValueError(f"token id {largest} does not fit two bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder = worker_cache(f"encoder {hash(tokenizer)}", lambda: WordEncoder(tokenizer))
        compress = zstandard.ZstdCompressor(level=3).compress
        size, end = 2 * (record - 1), np.array([end_id], "<u2").tobytes()
        rest = b""

        def rows(ids: list[bytes], tokens: list[int]) -> pa.RecordBatch:
            columns = [pa.array([compress(x) for x in ids], pa.binary()), pa.array(tokens, pa.int32()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["packed", "tokens", "ids_crc32"])

        for whole in batches:
            for batch in (whole.slice(i, 200) for i in range(0, whole.num_rows, 200)):
                parts = [rest]
                for value in batch.column("text").to_pylist():
                    parts += [np.frombuffer(encoder.encode(value or ""), "<u4").astype("<u2").tobytes(), end]
                data = b"".join(parts)
                full = len(data) // size
                rest = data[full * size :]
                if full:
                    yield rows([data[i * size : (i + 1) * size] for i in range(full)], [record - 1] * full)
        if rest:
            yield rows([rest + end * ((size - len(rest)) // 2)], [len(rest) // 2])

    return docs.select(F.col(text).alias("text")).mapInArrow(cut, "packed binary, tokens int, ids_crc32 long")


def write_shards(found: DataFrame, folder: str, key: int = 1, record: int = 2048, per_shard: int = 16384) -> DataFrame:
    """Write records as shards under ``folder``; returns where each record went.

    Result: number (in document order), slot, shard, offset (bytes from the
    shard's start), tokens and ids_crc32. The records are kept in the
    checkpoint folder first, so that numbers stay the same if a task repeats.
    Spark's own writer commits the files, so a lost executor leaves no half
    shard behind, and any storage that Spark writes to will do.
    """
    stored = found.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    counts = {r["_part"]: r["count"] for r in stored.groupBy("_part").count().collect()}
    first = dict(zip(sorted(counts), np.cumsum([0] + [counts[p] for p in sorted(counts)])[:-1].tolist()))
    size = sum(counts.values())

    def to_number(batches: pa.Array) -> pa.Array:
        ids = batches.to_numpy(zero_copy_only=False)
        return pa.array(np.array([first[p] for p in (ids >> 33).tolist()], np.int64) + (ids & ((1 << 33) - 1)))

    placed = stored.select("packed", "tokens", "ids_crc32", F.arrow_udf(to_number, "long")("_id").alias("number"))
    placed = placed.withColumn("slot", slot_of(F.col("number"), max(size, 1), key))
    def unpack(packed: pa.Array) -> pa.Array:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        return pa.array([expand(x) for x in packed.to_pylist()], pa.binary())

    unpacked = F.arrow_udf(unpack, "binary")
    shards = max(1, -(-size // per_shard))
    # The line separator of the text writer supplies each record's last id, which is zero.
    (
        placed.select("slot", "packed")
        .repartitionById(shards, (F.col("slot") / per_shard).cast("int"))
        .sortWithinPartitions("slot")
        .select(unpacked("packed").cast("string").alias("value"))
        .write.option("lineSep", "\x00\x00")
        .text(folder)
    )
    return placed.select(
        "number",
        "slot",
        (F.col("slot") / per_shard).cast("int").alias("shard"),
        ((F.col("slot") % per_shard) * (2 * record)).alias("offset"),
        "tokens",
        "ids_crc32",
    )
