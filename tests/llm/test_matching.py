"""Near-duplicates, benchmark passages, licenses, nearest vectors and quotes against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from logbook.llm import simhash
from logbook.llm.components import connected_components
from logbook.llm.decontaminate import contaminated
from logbook.llm.licenses import license_notices, scan_licenses
from logbook.llm.nearest import nearest_neighbours
from logbook.llm.quotes import first_messages, quoted_conversations


def components_of(prints, radius):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("shard_rows", [64, 4096])
def test_linked_prints_equal_brute_force(spark, monkeypatch, shard_rows):
    """Chains and clusters of prints, also with shards so small that they are split again and again."""
    draw = random.Random(1)
    prints = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        prints.append(draw.choice(prints) ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(1, 5))) & (1 << 64) - 1)
    prints = list(dict.fromkeys(prints))
    monkeypatch.setattr(simhash.shards, "__defaults__", (shard_rows,))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, shingle, carry: documents.selectExpr("doc_id", "cast(text AS long) AS print"))
    rows = simhash.near_duplicates(spark.createDataFrame([(i, str(p)) for i, p in enumerate(signed)], "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == components_of(prints, 4)


def test_odd_documents_in_near_duplicates(documents, odd_rows):
    rows = simhash.near_duplicates(documents(odd_rows)).collect()
    found = sorted((str(r.doc_id), r.component_id) for r in rows)
    assert found == sorted([("1", 1), ("2", 1), ("3", 1), ("None", 1), ("4", 4), ("4", 4), ("5", 4), ("None", 4), ("6", 6), ("7", 7)])
    assert simhash.near_duplicates(documents([])).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(101, 161)} == {100}
    assert {found[i] for i in range(200, 260)} == {7}
    assert 5 not in found


def test_passages_with_replaced_words(spark, documents):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(4000)]
    item = draw.sample(words, 30)
    noise = lambda n: [f"n{draw.randrange(10**6)}" for _ in range(n)]
    texts = {1: noise(40) + item + noise(5), 2: noise(9) + item[5:18], 3: noise(50), 4: item[:8] + noise(8) + item[16:24]}
    for doc_id in range(10, 40):  # any two words of thirteen replaced
        part = item[8:21]
        for k in draw.sample(range(13), 2):
            part[k] = "other"
        texts[doc_id] = noise(draw.randrange(20)) + part + noise(3)
    rows = [(i, " ".join(t).upper()) for i, t in texts.items()] + [(50, None), (51, ""), (None, " ".join(item))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short to tell")], "item_id long, text string")
    found = contaminated(documents(rows), benchmark, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (None, 1), *((i, 1) for i in range(10, 40))}
    assert {r.doc_id: r.first_word for r in found}[1] == 40
    assert contaminated(documents([]), benchmark, ["doc_id"]).count() == 0


def test_passages_with_words_replaced_at_any_place(spark, documents):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (8, 9, 13)}
    cases = [(n, {k}) for n in (8, 9) for k in range(n)] + [(13, {j, k}) for k in range(13) for j in range(k)]
    rows = [(i, " ".join("other" if k in gone else w for k, w in enumerate(items[n]))) for i, (n, gone) in enumerate(cases)]
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    found = contaminated(documents([*rows, (900, "w8x0 w8x1 w8x2 w8x3 a b c d")]), benchmark, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, n) for i, (n, _) in enumerate(cases)}


def test_license_notices(documents, odd_rows):
    rows = [
        (20, "Intro\nReleased under the MIT License.\nMore"),
        (21, "licensed UNDER cc by-nc, 4.0"),
        (22, "under the terms of this contract the mit wrote a license"),
        (23, "Permission is hereby granted free of charge to any person obtaining a copy of this software and its associated files"),
    ]
    found = {r.doc_id: r for r in scan_licenses(documents(rows + odd_rows)).collect()}
    assert [(p.label, p.start) for p in found[20].places] == [("mit", 4)]
    assert [(n.label, n.near) for n in found[21].notices] == [("cc-by", False), ("cc-by-nc", True), ("cc-by-sa", False)]  # six of seven words
    assert not found[22].places and not found[22].notices
    assert [n.label for n in found[23].notices] == ["mit"]
    assert (found[1].n_words, found[2].n_words, found[6].n_words) == (0, 0, 60_000)
    assert scan_licenses(documents([])).count() == 0


def test_wrapped_license_notices(documents):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    far = "All of them have\nsome rights and a table\nwas reserved"
    twice = "Licensed under CC BY-NC 4.0.\n" * 2
    rows = [(1, f"Copyright us\nx\n{bsd}\n1. one"), (2, mit), (3, "Some prose.\nAll rights reserved.\nMore"), (4, far), (5, twice)]
    found = {r.doc_id: [n.label for n in r.notices if n.near] for r in scan_licenses(documents(rows)).collect()}
    assert found == {1: ["bsd"], 2: ["mit"], 3: ["reserved"], 4: [], 5: ["cc-by-nc"]}


def test_notices_equal_a_plain_search(documents):
    # Made-up notices and texts over few words, so that shares lie around the threshold.
    deal, words = random.Random(5), [f"w{i}" for i in range(14)]
    notices = tuple((f"n{i}", " ".join(deal.choices(words, k=deal.randint(1, 9)))) for i in range(25))
    rows = [(i, "".join(deal.choice(words) + deal.choice([" ", " ", " ", ", ", "\n", "\n \n"]) for _ in range(deal.randint(0, 40)))) for i in range(300)]

    def plain(text):
        paragraphs = re.split(r"\n(?: *\n)+", text)
        blocks = [set(re.findall(r"\w+", b)) for b in (*text.split("\n"), *paragraphs)]
        wanted = [(label, set(notice.split())) for label, notice in notices]
        shares = {label: max(len(notice & b) / len(notice) for b in blocks) for label, notice in wanted}
        return {label for label, share in shares.items() if share >= 0.8}

    found = {r.doc_id: {n.label for n in r.notices} for r in scan_licenses(documents(rows), notices, threshold=0.8).collect()}
    assert found == {i: plain(text) for i, text in rows}


def test_notices_from_license_texts(spark, documents):
    # Made-up licenses; the second paragraph is in both and tells nothing.
    grant, other = "You may use, copy and\nchange this work for ever.", "Nobody may sell any of this to a third party."
    shared = "There is no warranty of any kind for this work."
    texts = [("a", f"{grant}\n\n{shared}\n\nThe end."), ("b", f"{other}\n \n{shared.upper()}"), ("c", None), (None, grant)]
    notices = license_notices(spark.createDataFrame(texts, "label string, text string"))
    assert [label for label, _ in notices] == ["a", "b"]
    found = scan_licenses(documents([(1, f"x\n{grant}"), (2, shared), (3, other)]), notices).collect()
    assert {r.doc_id: [n.label for n in r.notices] for r in found} == {1: ["a"], 2: [], 3: ["b"]}


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    x = np.round(draw.normal(size=(400, 12)), 1)
    x[50:90] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    for query in range(0, 400, 20):
        distances = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(400), distances)) if i != query][:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == best
    few = vectors.where("vec_id < 3 OR vec_id >= 900")
    assert nearest_neighbours(few, few, 5).count() == 6
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_conversations_from_quotes(spark):
    # Mail made up for the test.
    rows = [
        (1, "Shall we meet on Monday?\n\nOr later?"),
        (2, "A message that nobody answers"),
        (3, "Monday is fine.\n\nAnn wrote:\n> shall we meet\n> on MONDAY?"),
        (4, "> Monday is fine.\n>> Shall we meet on Monday?\n\nSee you then"),
        (5, "> never written by anyone\nHello"),
        (6, None),
        (None, "lost"),
        (6, None),
    ]
    found = {r.message_id: r for r in quoted_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.place, r.parent_id) for i, r in found.items()} == {
        1: (1, 0, None), 2: (2, 0, None), 3: (1, 1, 1), 4: (1, 2, 3), 5: (5, 0, None), 6: (6, 0, None)
    }
    assert (found[3].text, found[4].text, found[6].text) == ("Monday is fine.", "See you then", "")


def test_lost_messages_and_shortened_quotes_keep_conversations_whole(spark):
    # Mail made up for the test; the message that 2 and 3 quote directly is lost.
    rows = [
        (1, "The hall is free on Monday. It has room for forty guests,\nand we may bring our own food."),
        (2, "> A lost answer\n>> The hall is free on Monday. It has room for forty guests,\n>> and we may bring our own food.\n\nGood"),
        (3, "> A lost answer\n>> and we may bring our own food.\n\nI bring soup"),
        (4, "> and we may bring our own food.\n\nWe are fifty"),
        (5, "> The hall is free\n> on Monday.\n\nFine with me"),
        (6, "> Good\n>> A lost answer\n\nYes"),
    ]
    found = {r.message_id: (r.conversation_id, r.parent_id) for r in quoted_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None), 2: (1, 1), 3: (1, 1), 4: (1, 1), 5: (1, 1), 6: (1, 2)}


def test_first_messages_of_long_and_wide_conversations(spark):
    rng = random.Random(12)
    parents = {i: i - 1 for i in range(2, 600)}  # one chain
    parents |= {i: 1000 for i in range(1001, 1400)}  # very many answers to one message
    parents |= {i: rng.randint(2000, i - 1) for i in range(2001, 2500) if rng.random() < 0.9}
    expected = {}
    for i in sorted(parents):
        expected[i] = expected.get(parents[i], parents[i])
    found = first_messages(spark.createDataFrame(list(parents.items()), "message_id long, parent_id long").repartition(5))
    assert {r.message_id: r.conversation_id for r in found.collect()} == expected
    assert quoted_conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0
