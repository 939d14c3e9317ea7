"""Near copies by SimHash: fingerprints of word shingles, linked by bit distance.

Pairs of fingerprints are found through an embedding. A fingerprint becomes a
vector of bit counts, one for each two-bit segment. Flipping a bit changes one
count by one, so the Manhattan distance of two vectors never exceeds the bit
distance. The vector is cut into groups of segments. Two fingerprints within
``distance`` bits disagree in at most that many groups, so they share a grid
cell made of the remaining groups' counts. Each fingerprint enters one cell for
every choice of agreeing groups. Within a cell only rows whose agreeing groups
have the same bits can be near, so cells are told apart by these bits too, and
what is left is verified exactly. So few groups do, however many rows there are.
Crowded cells are split over many tasks, so that no task holds one whole.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.components import connected_components
from snapfold.llm.text import LOWER, as_bytes, blocks, mix

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
# Cells with more fingerprints than this are searched outward from one member.
_SMALL_CELL = 32
# Fingerprints of one cell that a task holds at a time.
CELL_ROWS = 200_000


def simhash(data: bytes | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles of a text (0 when it has no word)."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    ones, total, carry = np.zeros(64, np.int64), 0, []
    for block in blocks(data or b"", separator=_SPACE):
        words = carry + block.translate(LOWER).split()
        if len(words) >= shingle:
            text = b" ".join(words)
            end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            start = np.concatenate(([0], end[:-1] + 1))
            count = len(words) - shingle + 1
            hashes = np.fromiter(
                (digest(text[a:b], 42) for a, b in zip(start[:count].tolist(), end[shingle - 1 :].tolist())), np.uint64, count
            )
            for part in np.array_split(hashes, count // 65536 + 1):
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += count
        carry = words[max(0, len(words) - shingle + 1) :]
    if not total:
        return digest(b" ".join(carry), 42) if carry else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(x, shingle) for x in as_bytes(texts)], np.uint64).view(np.int64))

    return F.arrow_udf(compute, "long").asNondeterministic()(text)


def choose_groups(fingerprints: int, distance: int) -> int:
    """Groups of segments that keep cells small: more for more fingerprints.

    Two random fingerprints agree on both bits of a segment with probability
    1/4. Eight groups do for over a trillion fingerprints.
    """
    for groups in range(distance + 2, distance + 4):
        if fingerprints * 0.25 ** (32 * (groups - distance) / groups) <= 500:
            return groups
    return distance + 4


def _cell_masks(groups: int, distance: int) -> np.ndarray:
    edges = [round(32 * g / groups) for g in range(groups + 1)]
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return np.array([sum(c) for c in itertools.combinations(masks, groups - distance)], np.uint64)


def _near(cell: np.ndarray, node: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect what lies within ``distance`` bits in each cell (rows sorted by cell)."""
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    sizes = np.diff(np.append(starts, len(cell)))
    size = np.repeat(sizes, sizes)
    at = np.flatnonzero((size > 1) & (size <= _SMALL_CELL))
    for shift in range(1, _SMALL_CELL):
        at = at[at + shift < len(cell)]
        at = at[cell[at] == cell[at + shift]]
        if not len(at):
            break
        hit = at[np.bitwise_count(bits[at] ^ bits[at + shift]) <= distance]
        yield node[hit], node[hit + shift]
    for start, n in zip(starts[sizes > _SMALL_CELL], sizes[sizes > _SMALL_CELL]):
        rest, rest_node, queue = bits[start : start + n], node[start : start + n], []
        while len(rest):
            if not queue:  # a new component begins with any member left
                queue, rest, rest_node = [(rest[0], rest_node[0])], rest[1:], rest_node[1:]
            value, name = queue.pop()
            hit = np.bitwise_count(rest ^ value) <= distance
            if hit.any():
                yield np.full(hit.sum(), name), rest_node[hit]
                queue.extend(zip(rest[hit], rest_node[hit]))
                rest, rest_node = rest[~hit], rest_node[~hit]


def _split_cells(cell: np.ndarray, node: np.ndarray, crowded: np.ndarray, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows and the cells they enter, after crowded cells are split.

    The rows of a crowded cell are dealt into chunks, and every two chunks
    share a smaller cell. So any two of its rows still meet.
    """
    if not len(crowded):
        yield np.arange(len(cell)), cell
        return
    at = np.minimum(np.searchsorted(crowded, cell), len(crowded) - 1)
    many = np.where(crowded[at] == cell, chunks[at], 1)
    plain = np.flatnonzero(many == 1)
    yield plain, cell[plain]
    own = (mix(node.view(np.uint64) + np.uint64(1)) % many.astype(np.uint64)).astype(np.int64)
    for step in range(1, int(many.max(initial=1))):
        rows = np.flatnonzero(many > step)
        other = (own[rows] + step) % many[rows]
        pair = np.minimum(own[rows], other) * many[rows] + np.maximum(own[rows], other) + 1
        yield rows, mix(cell[rows] + mix(pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def near_links(prints: DataFrame, distance: int = 4, groups: int | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct fingerprints (node long, bits long). Fingerprints
    end up connected exactly when a chain of such pairs connects them; a dense
    group gives a spanning tree, not all its pairs. Cells of more than about
    ``cell_rows`` fingerprints are split. They are found on a sample, which
    decides only how the work is shared out.
    """
    size = prints.count()
    masks = _cell_masks(groups or choose_groups(size, distance), distance)
    crowded, chunks = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint64(0x5555555555555555)
        salt = np.arange(1, len(masks) + 1, dtype=np.uint64) << np.uint64(56)
        for batch in batches:
            for part in (batch.slice(i, 20000) for i in range(0, batch.num_rows, 20000)):
                node, bits = (part.column(c).to_numpy(zero_copy_only=False) for c in ("node", "bits"))
                x = bits.view(np.uint64)
                counts = (x & low) + ((x >> np.uint64(1)) & low)
                cells = mix((counts[:, None] & masks) + salt * np.uint64(0x9E3779B97F4A7C15) + salt)
                cells = mix(cells + mix(x[:, None] & masks)).ravel()
                node, bits = np.repeat(node, len(masks)), np.repeat(bits, len(masks))
                for rows, cell in _split_cells(cells, node, crowded, chunks):
                    yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(node[rows]), pa.array(bits[rows])], ["cell", "node", "bits"])

    def within_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # rows of the cell that the next batch may continue
        for batch in itertools.chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            if batch is not None:
                new = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "node", "bits"))
                held.append(new)
                if new[0][0] == new[0][-1]:
                    continue
            if not held:
                return
            cell, node, bits = (np.concatenate(x) for x in zip(*held))
            cut = len(cell) if batch is None else int(np.flatnonzero(cell != cell[-1])[-1]) + 1
            held = [(cell[cut:], node[cut:], bits[cut:])] if cut < len(cell) else []
            for a, b in _near(cell[:cut], node[:cut], bits[:cut].view(np.uint64), distance):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    cell_schema = "cell long, node long, bits long"
    if size > cell_rows:  # otherwise no cell can be crowded
        one_in = min(32, max(1, cell_rows // 1000))
        # At most about 10,000 cells can hold this many rows, so the list of them stays small.
        limit = max(cell_rows, size * len(masks) // 10_000)
        sample = prints.select("node", "bits").where(F.pmod(F.xxhash64("node"), F.lit(one_in)) == 0)
        found = sample.mapInArrow(to_cells, cell_schema).groupBy("cell").count().where(F.col("count") > limit // one_in).collect()
        found = sorted((r["cell"] % (1 << 64), 2 * r["count"] * one_in // limit + 1) for r in found)
        crowded, chunks = np.array([c for c, _ in found], np.uint64), np.array([n for _, n in found], np.int64)

    return (
        prints.select("node", "bits")
        .mapInArrow(to_cells, cell_schema)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(within_cells, "a long, b long")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Per document: key, ``bits`` (SimHash) and ``component_id``.

    The component is the smallest key reachable over links of at most
    ``distance`` bits. A null text counts as empty; texts without words have
    fingerprint 0 and are linked like any other. Repeated rows each get a
    row, a null key gets the component of its fingerprint (null if no row
    there has a key), and other columns are ignored.
    """
    prints = docs.select(F.col(key).cast("long").alias("doc_id"), fingerprint(F.col(text), shingle).alias("bits")).checkpoint()
    # Equal texts meet here, combined before the shuffle; from now on one row stands for them.
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    components = connected_components(near_links(distinct, distance))
    named = distinct.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits", "left").select(F.col("doc_id").alias(key), "bits", "component_id")
