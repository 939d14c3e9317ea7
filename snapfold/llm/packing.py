"""Packing of tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``capacity`` tokens. Pieces are dealt into
groups of bounded size, and each group is packed by one task: first by best
fit, longest piece first, then by a local search over the sequences that are
not full. The search moves a piece, swaps one piece for another or one for
two, whenever that raises the sum of squared fills. Room thereby gathers in
the emptiest sequences until they are empty.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.llm.text import worker_cache

# Pieces packed by one task at a time.
GROUP_PIECES = 20_000
# Words a worker remembers the tokens of.
_CACHED_WORDS = 1_000_000


class _Remembered(dict):
    """Values made by a function when first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class WordEncoder:
    """Token ids of whole texts, put together from remembered words.

    For a tokenizer that never joins characters across white space, lowers
    case and drops white space. Texts that could break this (text not in
    normal form, special tokens, rare separators) go through the tokenizer, and
    so do words with characters that this Python's Unicode tables don't know.
    """

    PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.pieces = regex.compile(self.PIECES)
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        self.byte_letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.of_piece = _Remembered(self._piece)
        self.of_word = _Remembered(self._word)

    def _piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isalpha()  # such letters stand for themselves
        found = self.model.tokenize(piece if plain else piece.encode().decode("latin-1").translate(self.byte_letters))
        return struct.pack(f"<{len(found)}I", *[t.id for t in found])

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            return self.of_piece[word]
        if word[-1] in ".,!?;:" and word[:-1].isalpha():
            return self.of_piece[word[:-1]] + self.of_piece[word[-1]]
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            return self._whole(word)
        return b"".join(map(self.of_piece.__getitem__, self.pieces.findall(word)))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if "<|" in text or "Σ" in text or any(c in text for c in "\x1c\x1d\x1e\x1f") or not unicodedata.is_normalized("NFC", text):
            return self._whole(text)
        if len(self.of_word) > _CACHED_WORDS:
            self.of_word.clear()
            self.of_piece.clear()
        return b"".join(map(self.of_word.__getitem__, text.lower().split()))


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file; by default the word tokenizer of $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


PIECE_FIELDS = "piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of each document: key, piece, start, length, ids (little-endian uint32).

    A document is its token ids followed by ``end_id``. Only documents longer
    than ``capacity`` are cut. A null text counts as empty and gives the end
    token alone.
    """
    fields = docs.select(F.col(key).alias("doc_id")).schema.fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_cache(f"encoder {hash(tokenizer)}", lambda: WordEncoder(tokenizer))
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                row, piece, start, length, ids = [], [], [], [], []
                for i, value in enumerate(batch.column("text").to_pylist()):
                    data = encoder.encode(value or "") + end
                    for nth, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at : at + 4 * capacity]
                        row.append(i)
                        piece.append(nth)
                        start.append(at // 4)
                        length.append(len(part) // 4)
                        ids.append(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    schema = T.StructType(fields + T._parse_datatype_string(PIECE_FIELDS).fields)
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema).withColumnRenamed("doc_id", key)


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[target].append(item)
        else:
            room, target = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room.setdefault(room - size, []).append(target)
            rooms |= 1 << (room - size)
    return bins


def _sums(own: np.ndarray, capacity: int) -> np.ndarray:
    """For every size up to ``capacity``: the most tokens within it that one or two of ``own`` make up."""
    sizes, times = np.unique(own, return_counts=True)
    pairs = (sizes[:, None] + sizes[None, :])[~np.diag(times < 2)]
    out = np.zeros(capacity + 1, np.int64)
    for found in (sizes, pairs[pairs <= capacity]):
        out[found] = found
    return np.maximum.accumulate(out)


def _taken(own: list[int], lengths: list[int], total: int) -> list[int]:
    """One or two of the items ``own`` that have ``total`` tokens."""
    seen: dict[int, int] = {}
    for i in own:
        if lengths[i] == total:
            return [i]
    for i in own:
        if total - lengths[i] in seen:
            return [seen[total - lengths[i]], i]
        seen[lengths[i]] = i
    raise ValueError(f"no items of {total} tokens")


def _improve(bins: list[list[int]], lengths: list[int], capacity: int, tries: int | None = None) -> list[list[int]]:
    """Empty the least filled bins until no exchange helps or no fewer bins are possible.

    One or two items of a bin go to another one, alone or in exchange for a
    smaller item. Each exchange raises the sum of squared fills, so the search
    ends. ``tries`` limits how many bins are tried; by default nothing does.
    """
    bins = [list(b) for b in bins]
    fill = np.array([sum(lengths[i] for i in b) for b in bins], np.int64)
    fewest = -(-int(fill.sum()) // capacity)
    used, moved = len(bins), True
    while moved and used > fewest:
        moved = False
        unfilled = np.flatnonzero((fill > 0) & (fill < capacity))
        unfilled = unfilled[np.argsort(fill[unfilled], kind="stable")]
        # What a bin may give back: one of its items, or nothing (-1).
        item = np.array([i for b in unfilled for i in (-1, *bins[b])], np.int64)
        home = np.repeat(unfilled, [len(bins[b]) + 1 for b in unfilled])
        size = np.array([lengths[i] if i >= 0 else 0 for i in item.tolist()], np.int64)
        row = {i: n for n, i in enumerate(item.tolist()) if i >= 0}
        for source in unfilled.tolist():
            if used <= fewest or tries == 0:
                break
            tries = tries if tries is None else tries - 1
            while bins[source]:
                held = fill[home]
                gain = _sums(np.array([lengths[i] for i in bins[source]]), capacity)[size + capacity - held] - size
                better = np.where((gain > 0) & (home != source) & (held > 0), gain * (held + gain - fill[source]), 0)
                best = int(better.argmax())
                if better[best] <= 0:
                    break
                target, go = int(home[best]), int(item[best])
                for i in _taken(bins[source], lengths, int(gain[best] + size[best])):
                    bins[source].remove(i)
                    bins[target].append(i)
                    home[row[i]] = target
                if go >= 0:
                    bins[target].remove(go)
                    bins[source].append(go)
                    home[best] = source
                fill[target] += gain[best]
                fill[source] -= gain[best]
                moved = True
            used -= not bins[source]
    return [b for b in bins if b]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers of each bin, for items of 1 to ``capacity``."""
    return _improve(_best_fit(lengths, capacity), lengths, capacity)


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and place there.

    Every row is placed, repeated rows included. Lengths must lie between 1
    and ``capacity``. Sequences are filled from offset 0 without gaps. The
    pieces are checkpointed, so a repeated task packs the same group again;
    ``order`` breaks ties between equal lengths.
    """
    stored = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = stored.count() // GROUP_PIECES + 1

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in (*order, "_row")])
        lengths = table.column(length).to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        first = table.column("_group")[0].as_py() << 32
        for number, items in enumerate(pack_lengths(lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = first + number, at
                at += lengths[i]
        return table.drop_columns(["_group", "_row"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = T.StructType(pieces.schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return stored.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).groupBy("_group").applyInArrow(place, schema)
