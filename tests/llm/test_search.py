"""Near copies, benchmark passages, licences and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash

from snapfold.llm import components, decontaminate, fingerprints, licenses, queries, simhash
from snapfold.llm.text import blocks, hashed_words

SCHEMA = "doc_id long, text string, lang string, bits string, hits string"
WORDS = "river stone amber lantern forest copper meadow signal harbor winter écran größe 2031 velvet ladder".split()


def invented(seed: int, n: int) -> str:
    """Made-up text for the tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(texts)], SCHEMA)


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(names: list[int], linked) -> dict[int, int]:
    group = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def test_simhash_groups_match_all_pairs(spark):
    texts = []
    for seed in range(12):
        base = invented(seed, 150).split()
        texts.append(" ".join(base))
        for edit in range(4):
            changed = list(base)
            changed[(seed * 7 + edit * 31) % 150] = "edited"
            texts.append(" ".join(changed))
    texts += [None, "", "  ", "One", "one", "a b c", "A B C D", "\tx\x0by\x0cz w", "x\x00y \x1f", texts[0], texts[0]]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {i: r["bits"] % (1 << 64) for i, r in found.items()} == prints
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(texts) - 20  # there was something to link


@pytest.mark.parametrize(("groups", "cell_rows"), [(6, 1000), (7, 1000), (9, 1000), (6, 12), (7, 3)])
def test_links_connect_what_all_pairs_connect(spark, groups, cell_rows):
    rng = random.Random(groups)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = set(centres)
    for centre in centres:
        for _ in range(60):
            value = centre
            for _ in range(rng.randrange(1, 6)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, bits long"), groups=groups, cell_rows=cell_rows)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    expected = smallest_reachable(list(range(len(values))), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    assert {i: found.get(i, i) for i in expected} == expected


def test_rows_of_a_split_cell_still_meet_in_smaller_ones():
    node = np.arange(300)
    cell = np.where(node < 240, 5, 9).astype(np.uint64)
    members: dict[int, set] = {}
    for rows, cells in simhash._split_cells(cell, node, np.array([5], np.uint64), np.array([8])):
        for row, name in zip(rows.tolist(), cells.tolist()):
            members.setdefault(name, set()).add(row)
    assert members.pop(9) == set(range(240, 300))
    assert len(members) == 28 and max(map(len, members.values())) < 100
    assert {(a, b) for m in members.values() for a in m for b in m} == {(a, b) for a in range(240) for b in range(240)}


def test_components_of_a_long_chain_with_loops_and_repeats(spark):
    rows = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 5), (5, 3), (3, 5)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 5: 3}


def words_of(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        for i in range(max(1, len(own) - 9)):
            window = own[i : i + 10]
            for at in range(len(words) - len(window) + 1) if window else []:
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


ITEMS = [(1, invented(100, 40)), (2, invented(101, 12)), (10, "Short Item"), (11, "one"), (12, None), (13, " ,.! "), (14, invented(100, 25)), (15, "a a a a a a a a a a a a")]


@pytest.mark.parametrize("block", [32_000_000, 300])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    passage = ITEMS[0][1].split()
    texts = [
        None, "", "?!", "ONE", "the short, item; short item", "a " * 30, invented(1, 300),
        f"{invented(2, 20)} {' '.join(passage[5:20]).upper()} {invented(3, 20)} {' '.join(passage[8:17])}",
        f"{ITEMS[1][1]} {ITEMS[1][1]}", " ".join(passage[:9]), " ".join(passage[-10:]),
    ]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontaminate.find_passages(documents(spark, texts), benchmark, out="found").collect()
    assert len(found) == len(texts) and "hits" in found[0]
    for row in found:
        assert (row["found"]["n_words"], row["found"]["n_hit"], row["found"]["items"]) == plain_hits(row["text"], ITEMS), row["text"]


@pytest.mark.parametrize("block", [32_000_000, 100])
def test_passages_of_items_without_an_id_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    items = [(None, invented(110, 12)), (None, invented(111, 15)), (4, invented(112, 10))]
    texts = [f"{invented(4, 9)} {items[0][1]}", f"{items[1][1]} {items[2][1]}", invented(5, 40)]
    found = decontaminate.find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), out="found")
    assert {r["doc_id"]: (r["found"]["n_hit"], r["found"]["items"]) for r in found.collect()} == {0: (12, []), 1: (25, ["4"]), 2: (0, [])}


def test_an_empty_benchmark_hits_nothing(spark):
    found = decontaminate.find_passages(documents(spark, ["a b", None]), spark.createDataFrame([], "item_id long, text string"), out="found")
    assert [r["found"]["n_hit"] for r in found.collect()] == [0, 0]


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = invented(5, 4000).encode()
    whole = hashed_words(text)[0]
    monkeypatch.setattr(blocks, "__defaults__", (1000, blocks.__defaults__[1]))
    assert np.array_equal(hashed_words(text)[0], whole)
    assert len(whole) == 4000 and len(np.unique(whole)) == len(set(text.split()))


def test_a_word_longer_than_a_block_stays_one_word():
    long = "é" * 1_700_000  # over three times the block size in bytes
    words = hashed_words(f"one {long} two {long}x two".encode())[0]
    assert len(words) == 5 and words[2] == words[4] and words[1] != words[3]
    text = f"one {long} two three four"
    assert simhash.simhash(text.encode()) == plain_simhash(text)


def plain_licenses(text, threshold):
    """Licences of the passages that reach the threshold, over every passage and template."""
    words, out = words_of(text), set()
    for name, templates in licenses.TEMPLATES.items():
        for template in templates:
            t = words_of(template)
            want = [tuple(t[i : i + 2]) for i in range(len(t) - 1)]
            for a in range(len(words)):
                for b in range(a + 2, min(len(words), a + 2 * len(t)) + 1):
                    left, shared = list(want), 0
                    for gram in (tuple(words[i : i + 2]) for i in range(a, b - 1)):
                        if gram in left:
                            left.remove(gram)
                            shared += 1
                    if 2 * shared / (len(want) + b - a - 1) >= threshold:
                        out.add(name)
    return out


def test_licence_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [
        None, "", "license", f"{invented(6, 30)}\n{notice}", notice.upper() + "!! " + "Released under the *MIT* License",
        "Licensed under our Apache License, Version 2.0.", "under the license of the version", invented(7, 60),
    ]
    found = documents(spark, texts).select("text", licenses.find_licenses(queries.F.col("text")).alias("found")).collect()
    got = [{m["license"] for m in r["found"]} for r in found]
    assert got[:5] == [set(), set(), set(), {"Apache-2.0"}, {"Apache-2.0", "MIT"}]
    assert got[6:] == [set(), set()]
    for row, names in zip(found, got):
        assert names <= plain_licenses(row["text"], 0.8)
        assert bool(names) == bool(plain_licenses(row["text"], 0.8))


GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE AUTHOR AND CONTRIBUTORS \"AS IS\" "
    "AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
)
NAMES = "* Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "


@pytest.mark.parametrize(
    ("text", "name"),
    [
        (GNU.format("program", "General", "2"), "GPL-2.0"),
        (GNU.format("program", "General", "3"), "GPL-3.0"),
        (GNU.format("library", "General", "2"), "GPL-2.0"),
        (GNU.format("library", "Library General", "2"), "LGPL-2.0"),
        (GNU.format("library", "Lesser General", "2.1"), "LGPL-2.1"),
        (GNU.format("program", "Lesser General", "3"), "LGPL-3.0"),
        (GNU.format("program", "Affero General", "3"), "AGPL-3.0"),
        (GNU.format("program", "General", "7"), "GPL"),
        ("Distributed under the GNU GPLv2.", "GPL-2.0"),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", "CC-BY-NC-ND-3.0"),
        ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
        ("Licensed under the Apache Software License, Version 1.1.", "Apache-1.1"),
        (BSD.format(""), "BSD-2-Clause"),
        (BSD.format(NAMES), "BSD-3-Clause"),
        (BSD[:140], "BSD"),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
         "copyright notice and this permission notice appear in all copies.", "ISC"),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "CC0-1.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"),
    ],
)
def test_related_licences_are_told_apart(text, name):
    index = licenses.TemplateIndex(licenses.TEMPLATES, 0.8, licenses.GENERAL)
    words = hashed_words(f"{invented(8, 20)} {text} {invented(9, 20)}".encode())[0]
    assert [m[0] for m in index.scan(words)] == [name]


def test_every_licence_template_names_its_own_licence():
    index = licenses.TemplateIndex(licenses.TEMPLATES, 0.8, licenses.GENERAL)
    for group in (licenses.TEMPLATES, licenses.GENERAL):
        for name, templates in group.items():
            for template in templates:
                assert [m[0] for m in index.scan(hashed_words(template.encode())[0])] == [name], template


def test_span_hashes_and_common_extensions():
    text = "abracadabra abracadabra xyz"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = fingerprints.PrefixHashes(codes)
    for size in (1, 3, 11):
        for i in range(len(text) - size + 1):
            for j in range(len(text) - size + 1):
                assert (hashes.spans(i, size) == hashes.spans(j, size)) == (text[i : i + size] == text[j : j + size])
    for i in range(len(text)):
        for j in range(len(text)):
            n = 0
            while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
                n += 1
            assert fingerprints.common_extension(hashes, i, hashes, j) == n


def test_fingerprints_compare_each_text_with_the_next(spark):
    texts = [invented(i, 80) for i in range(12)] + [None, "", "é", "ab😀", "abc", invented(3, 80), invented(4, 80) + " end"]
    rows = spark.createDataFrame([(i * 10, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, range string").repartition(3)
    found = {r["doc_id"] // 10: r for r in fingerprints.compare_with_next(rows).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, row in found.items():
        text, after = texts[i] or "", texts[i - 1] or ""  # the first document follows the last: texts[-1]
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["same_start"] == len(os.path.commonprefix([text, edited]))
        assert row["edited_fingerprint"] == fingerprints.as_text(fingerprints.fingerprint(edited))
        own, changed = ({t[j : j + fingerprints.SPAN] for j in range(len(t) - fingerprints.SPAN + 1)} for t in (text, edited))
        if len(text) > 200:  # within four standard deviations of the exact share
            assert abs(row["near_edited"] - len(own & changed) / len(own | changed)) < 0.25 and row["near_next"] < 0.25
    assert found[17]["fingerprint"] == found[3]["fingerprint"] and found[12]["fingerprint"] == found[13]["fingerprint"]
    assert found[13]["near_next"] == 1.0
    assert len({r["fingerprint"] for r in found.values()}) == len(texts) - 2


def test_common_starts_may_be_longer_than_a_block():
    text = "abcdefg😀" * 200_000  # over a million characters
    for same in (0, 1, fingerprints.BLOCK - 1, fingerprints.BLOCK, 1_200_001, len(text)):
        assert fingerprints.common_prefix(text, text[:same] + "!" + text[same + 1 :]) == min(same, len(text))
        assert fingerprints.common_prefix(text[:same], text) == same


def test_a_lone_document_is_its_own_next(spark):
    rows = spark.createDataFrame([(5, "abcdef")], "doc_id long, text string")
    row = fingerprints.compare_with_next(rows).first()
    assert row["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and row["near_next"] == 1.0
    assert fingerprints.compare_with_next(rows.limit(0)).count() == 0


def test_long_texts_are_fingerprinted_in_blocks(monkeypatch):
    text = invented(9, 3000)
    monkeypatch.setattr(fingerprints, "BLOCK", 5000)
    a = fingerprints.fingerprint(text)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    monkeypatch.setattr(fingerprints, "BLOCK", 1 << 19)
    hashes = fingerprints.PrefixHashes(codes)
    spans = fingerprints.mix(hashes.spans(np.arange(len(text) - fingerprints.SPAN + 1), fingerprints.SPAN)) >> np.uint64(32)
    assert np.array_equal(a[1], np.unique(spans)[: fingerprints.SKETCH])
    assert fingerprints.likeness(a, fingerprints.fingerprint(text[:12000] + invented(10, 900))) > 0.3
