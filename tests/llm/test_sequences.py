"""Tokens, packing and shards by exact round trips."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from snapfold.llm import packing, queries, shards

TEXTS = [
    None, "", " \n\t", "Don't STOP: it's 12,5% off!!", "Ärger Σας İstanbul", "e\u0301cole", "x\x1cy <|endoftext|> z", "<|ENDOFTEXT|>", "ﬁ ½ ²³ 'RE we'RE",
    "a\u00a0b\u2003c\u200bd", "名前 データ 😀😀", "word " * 9000, "Don't STOP: it's 12,5% off!!",
]


@pytest.fixture(scope="module")
def definition():
    return packing.read_tokenizer()


def expected_ids(definition, text, end=(0,)):
    return [*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, *end]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("piece", F.lit("clash"))


def test_pieces_hold_the_tokenizers_ids(spark, definition):
    found = {}
    for r in packing.token_pieces(documents(spark), definition).orderBy("doc_id", "piece").collect():
        assert r["start"] == len(found.get(r["doc_id"], [])) and r["length"] * 4 == len(r["ids"]) and 0 < r["length"] <= 2048
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert found == {i: expected_ids(definition, t) for i, t in enumerate(TEXTS)}


def test_every_character_has_the_tokenizers_ids(definition):
    encoder, plain = packing.WordEncoder(definition), Tokenizer.from_str(definition)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}b {c}" for c in characters[i : i + 64]) for i in range(0, len(characters), 64)]
    for text, expected in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.ids, repr(text[:20])


def test_shards_reject_ids_that_they_cannot_hold(spark, definition):
    with pytest.raises(ValueError, match="id 0"):
        shards.records(documents(spark), definition, end_id=3)
    large = Tokenizer.from_str(definition)
    large.add_tokens([f"<made up {i}>" for i in range(20_000)])
    with pytest.raises(ValueError, match="two bytes"):
        shards.records(documents(spark), large.to_str())


def test_every_piece_has_its_own_place(spark, data_dir):
    rows = queries.packed_sequences(spark, os.path.join(data_dir, "sf0.01")).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) <= -(-sum(r["length"] for r in rows) // 2048) * 1.01 + 1


def test_packing_improves_on_best_fit():
    rng = random.Random(4)
    for _ in range(30):
        lengths = [rng.choice([rng.randint(1, 100), rng.randint(20, 50)]) for _ in range(60)]
        bins = packing.pack_lengths(lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(60))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
        assert len(bins) <= len(packing._best_fit(lengths, 100))
    # Best fit needs three bins here; one swap empties the third.
    lengths = [6, 5, 4, 3, 2]
    assert len(packing._improve([[0, 3], [1, 2], [4]], lengths, 10, 50)) == 2
    assert packing.pack_lengths([], 100) == [] and packing.pack_lengths([100, 100], 100) == [[0], [1]]


def test_packing_goes_on_until_no_exchange_helps():
    rng = random.Random(6)
    lengths = [rng.randint(600, 760) for _ in range(4000)]
    bins = packing.pack_lengths(lengths, 2048)
    assert sorted(i for b in bins for i in b) == list(range(4000))
    assert all(sum(lengths[i] for i in b) <= 2048 for b in bins)
    assert len(packing._best_fit(lengths, 2048)) - len(bins) > 100
    assert len(packing._improve(bins, lengths, 2048)) == len(bins)


def test_packing_no_rows(spark, definition):
    pieces = packing.token_pieces(documents(spark).limit(0), definition)
    assert packing.pack(pieces).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65537])
def test_slots_are_a_permutation_that_depends_on_the_key(size):
    slots = shards.feistel(np.arange(size), size, 5)
    assert np.array_equal(np.sort(slots), np.arange(size))
    if size > 100:
        assert (slots != shards.feistel(np.arange(size), size, 6)).mean() > 0.9
        assert (slots == np.arange(size)).mean() < 0.05


def test_shards_read_back_in_slot_order(spark, definition, scratch_dir):
    found = shards.records(documents(spark).repartition(3), definition, record=64)
    placed = shards.write_shards(found, f"{scratch_dir}/shards", key=9, record=64, per_shard=50).collect()
    files = sorted(glob.glob(f"{scratch_dir}/shards/part-*"))
    assert sum(os.path.getsize(f) for f in files) == 128 * len(placed)
    assert sorted(r["slot"] for r in placed) == list(range(len(placed)))
    for r in placed:
        with open(files[r["shard"]], "rb") as file:
            file.seek(r["offset"])
            data = file.read(128)
        assert zlib.crc32(data[:-2]) == r["ids_crc32"] and data[-2:] == b"\x00\x00"
    whole = np.concatenate([np.fromfile(f, "<u2") for f in files])
    wanted = sum(len(expected_ids(definition, t)) for t in TEXTS)
    assert sum(r["tokens"] for r in placed) == wanted
    assert np.bincount(whole)[1:].sum() == sum(np.count_nonzero(expected_ids(definition, t)) for t in TEXTS)


def test_pipeline_stages_handle_odd_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = queries.table(spark, folder, "documents")
    extra = docs.limit(5).withColumn("text", F.lit(None).cast("string")).unionByName(docs.limit(5)).unionByName(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, extra, folder)
        assert kept.columns == docs.columns, name
        assert stage(spark, extra.limit(0), folder).count() == 0, name
    assert corpus_pipeline.STAGES[1][1](spark, extra, folder).where("text is null").count() == 0


def test_texts_stay_where_no_language_is_labelled(spark):
    rows = [(i, text, None) for i, text in enumerate(["amber river", "größe", "12 + 3", "", None, "слово"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unknown_language(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(["amber river", "größe", "слово"] * 3)


def test_one_row_stays_of_each_group_of_near_copies(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(60)) for w in ("amber", "river", "stone", "winter"))
    rows = [(7, one), (7, one), (3, one), (None, one), (5, two), (5, three), (None, four), (None, four)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, one), (5, two), (5, three), (None, four)], key=str)


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    kept = corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    labels = queries.table(spark, folder, "labels")
    assert kept.join(labels.where("toxic = 1"), "doc_id").count() <= 0.25 * labels.where("toxic = 1").count()
    groups, leaks = queries.near_duplicate_groups(spark, folder), queries.benchmark_leaks(spark, folder)
    lone = groups.groupBy("component_id").count().where("count = 1").select(F.col("component_id").alias("doc_id"))
    clean = labels.where("toxic = 0").join(lone, "doc_id").join(leaks.where("not contaminated"), "doc_id")
    assert clean.join(kept, "doc_id").count() >= 0.98 * clean.count()
