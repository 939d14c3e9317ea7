"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo a prime, give the hash of any span
in constant time. Spans can thus be compared without their characters,
and the longest common extension of two places is found by binary search. A
fingerprint is the hash of the whole text together with its smallest span
hashes. The share of those that two texts have in common estimates how alike
the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.text import mix, worker_cache

PRIME = 2**31 - 1
BASES = (911382323, 972663749)
SPAN = 10
SKETCH = 64
# Texts are hashed in blocks of this many characters.
BLOCK = 1 << 19


def _mod(x: np.ndarray) -> np.ndarray:
    """``x`` modulo PRIME for 64-bit values, by shifts: 2**31 counts as 1."""
    prime, bits = np.uint64(PRIME), np.uint64(31)
    x = (x & prime) + (x >> bits)
    x = (x & prime) + (x >> bits)
    return (x + ((x + np.uint64(1)) >> bits)) & prime


def _powers() -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each base and of its inverse, by doubling."""
    out = []
    for base in BASES:
        pair = []
        for b in (base, pow(base, -1, PRIME)):
            table = np.ones(1, np.uint64)
            while len(table) < BLOCK + SPAN + 1:
                table = np.concatenate([table, _mod(table * np.uint64(pow(b, len(table), PRIME)))])
            pair.append(table)
        out.append(tuple(pair))
    return out


class PrefixHashes:
    """Hash of any span of up to BLOCK + SPAN characters of text."""

    def __init__(self, codes: np.ndarray):
        self.tables = worker_cache("powers", _powers)
        self.length = len(codes)
        letters = codes.astype(np.uint64) + np.uint64(1)
        self.sums = []
        for power, _ in self.tables:
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(_mod(letters * power[: len(codes)]), out=sums[1:])  # below 2**51, so no overflow
            self.sums.append(_mod(sums))

    def spans(self, start, length) -> np.ndarray:
        """62-bit hashes of spans; equal spans have equal hashes wherever they lie."""
        parts = []
        for sums, (_, inverse) in zip(self.sums, self.tables):
            parts.append(_mod((sums[start + length] + np.uint64(PRIME) - sums[start]) * inverse[start]))
        return (parts[0] << np.uint64(31)) | parts[1]

    def windows(self, length: int) -> np.ndarray:
        """The hashes of all spans of one length, in order."""
        n = self.length - length + 1
        a, b = (_mod((s[length:] + np.uint64(PRIME) - s[:n]) * inverse[:n]) for s, (_, inverse) in zip(self.sums, self.tables))
        return (a << np.uint64(31)) | b


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest common run that starts at ``i`` in one text and ``j`` in the other."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.spans(i, middle) == b.spans(j, middle):
            low = middle
        else:
            high = middle - 1
    return low


def common_prefix(a: str, b: str) -> int:
    """How many characters two texts share from the start, of any length: block by block."""
    for at in range(0, min(len(a), len(b)), BLOCK):
        blocks = [PrefixHashes(_codes(x[at : at + BLOCK])) for x in (a, b)]
        same = common_extension(blocks[0], 0, blocks[1], 0)
        if same < BLOCK:
            return at + same
    return min(len(a), len(b))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values, ascending."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def fingerprint(text: str) -> tuple[int, np.ndarray]:
    """Hash of the whole text, and its ``SKETCH`` smallest distinct span hashes, ascending.

    A text shorter than ``SPAN`` has one span, itself; an empty text has none.
    """
    whole, smallest = len(text), np.zeros(0, np.uint64)
    for at in range(0, len(text), BLOCK):
        hashes = PrefixHashes(_codes(text[at : at + BLOCK + SPAN - 1]))
        whole = int(mix(np.array([(whole * 0x9E3779B97F4A7C15 + int(hashes.spans(0, min(BLOCK, hashes.length)))) % (1 << 64)], np.uint64))[0])
        size = min(SPAN, hashes.length)
        if size < SPAN and at:
            continue  # the previous block already covered these characters
        found = mix(hashes.windows(size)) >> np.uint64(32)
        # Only small ones can enter; all are looked at if repeats leave too few of them.
        small = found[found < (1 << 32) * 6 * SKETCH // len(found)]
        if len(small := _distinct(small)) >= SKETCH:
            found = small
        smallest = _distinct(np.concatenate([smallest, found]))[:SKETCH]
    return whole, smallest


def as_text(print_: tuple[int, np.ndarray]) -> str:
    """16 hex digits of the whole text's hash, then 8 for each span hash."""
    return f"{print_[0]:016x}" + print_[1].astype(">u4").tobytes().hex()


def likeness(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> float:
    """Estimated share of common spans, 0 to 1; 1 for equal texts."""
    if a[0] == b[0]:
        return 1.0
    union = np.union1d(a[1], b[1])[:SKETCH]
    if not len(union):
        return 0.0
    return float(np.isin(union, np.intersect1d(a[1], b[1])).mean())


def with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Documents in ranges of descending ``doc_id``, each range sorted and closed by its follower.

    ``docs`` has doc_id and text. The result adds ``range`` and ``follower``.
    The last row of every range is a follower: a copy of the document that
    comes next, which is the first document again after the last one. Texts
    are shuffled once. Ranges depend on id quantiles and only one id per
    range reaches the driver.
    """
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").where("doc_id is not null")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    def number(values: np.ndarray) -> np.ndarray:
        return len(cuts) - np.searchsorted(cuts, values, side="left")

    number_of = F.arrow_udf(lambda x: pa.array(number(x.to_numpy(zero_copy_only=False)).astype(np.int32)), "int")
    heads = [tuple(r) for r in ids.groupBy(number_of("doc_id").alias("range")).agg(F.max("doc_id")).orderBy("range").collect()]
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("doc_id").to_numpy(zero_copy_only=False)
            copies = [i for i, v in enumerate(values.tolist()) if v in before]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number(values).astype(np.int32)), pa.array(np.zeros(len(values), bool))], names)
            if copies:
                again = batch.take(pa.array(copies))
                to = [before[v] for v in values[copies].tolist()]
                yield pa.RecordBatch.from_arrays([*again.columns, pa.array(to, pa.int32()), pa.array(np.ones(len(to), bool))], names)

    names = ["doc_id", "text", "range", "follower"]
    dealt = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(deal, "doc_id long, text string, range int, follower boolean")
    return dealt.repartitionById(len(cuts) + 1, F.col("range")).sortWithinPartitions("range", "follower", F.desc("doc_id"))


FIELDS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, "
    "same_start long"
)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one that ends like the next document begins.

    The last third of a text (rounded down) is replaced by as many first
    characters of the next document in descending key order, or by all it
    has. ``near_edited`` and ``near_next`` compare a text's fingerprint with
    the edited text's and the next document's. ``same_start`` is how many
    characters the text and the edited one have in common from the start, so it
    tells where the edit begins to show. Null texts count as empty,
    rows without a key are left out, and a lone document is its own next.
    """
    import hashlib

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before, which waits for its next document
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "follower"))):
                value = row[1] or ""
                found = (row[0], value, row[2], row[3], fingerprint(value))
                if held and not held[3] and held[2] == row[2]:
                    kept = held[1][: len(held[1]) - len(held[1]) // 3]
                    edited = kept + value[: len(held[1]) // 3]
                    changed = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((held[0], len(held[1]), digest, as_text(held[4]), as_text(changed), likeness(held[4], changed), likeness(held[4], found[4]), common_prefix(held[1], edited)))
                held = found
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [f.split()[0] for f in FIELDS.split(", ")])

    return with_next(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))).mapInArrow(compare, FIELDS).withColumnRenamed("doc_id", key)
