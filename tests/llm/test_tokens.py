"""Token ids, packing and token files against the tokenizer itself and exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logbook.llm.packing import fullest_filling, pack_sequences, plan_fillings
from logbook.llm.token_files import TokenFile, file_parts, read_token_files, with_starts, write_token_files
from logbook.llm.tokens import TextEncoder, read_tokenizer, token_pieces


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TextEncoder(read_tokenizer(tokenizer_path), capacity=40)


@given(st.lists(st.text(alphabet=st.sampled_from("ab .,'\n\t9-é漢 "), max_size=30), max_size=4))
@example([" \n9", "\n9", "a\n9", "a \n9", "a\n", "a\n\nb", "a\n\n\nb c", "a.\nb,", "\na b", "a\r\nb"])
@settings(max_examples=500, deadline=None)
def test_encoder_equals_the_tokenizer(encoder, texts):
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode(texts)] == expected


def expected_ids(path, rows):
    tokenizer = Tokenizer.from_file(path)
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows]


def test_pieces_cover_every_document(documents, odd_rows, tokenizer_path):
    pieces = token_pieces(documents(odd_rows), tokenizer_path, max_length=100).collect()
    found = sorted((str(p.doc_id), p.length, zlib.crc32(p.ids)) for p in pieces)
    expected = []
    for doc_id, ids in expected_ids(tokenizer_path, odd_rows):
        borders = [0, *range(len(ids) % 100 or 100, len(ids) + 1, 100)]
        expected += [(str(doc_id), b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for a, b in zip(borders, borders[1:], strict=False)]
    assert found == sorted(expected)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6), min_size=1, max_size=7))
@settings(max_examples=150, deadline=None)
def test_filling_is_the_fullest(counts):
    longest = max(counts)
    sums = {longest}
    for length, n in counts.items():
        n -= length == longest
        sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= 30}
    filling = fullest_filling(counts, 30)
    assert sum(k * n for k, n in filling.items()) == max(sums)
    assert all(n <= counts[k] for k, n in filling.items())
    plan = plan_fillings(counts, 30)
    assert {k: sum(f.get(k, 0) * times for f, times in plan) for k in counts} == counts


def test_packed_rows_lie_without_gaps(spark):
    lengths = [(i, 1 + i * 7919 % 40, "kept") for i in range(3000)]
    rows = pack_sequences(spark.createDataFrame(lengths, "doc_id long, length long, offset string").repartition(5), 64).collect()
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted((r.doc_id, r.length) for r in rows) == [(i, n) for i, n, _ in lengths]
    assert len(by) <= 1.01 * sum(n for _, n, _ in lengths) / 64 + 1


def test_packing_nothing_and_bad_lengths(spark):
    empty = spark.createDataFrame([], "length long")
    assert pack_sequences(empty, 8).count() == 0
    with pytest.raises(Exception, match="length must be 1 to 8"):
        pack_sequences(spark.createDataFrame([(9,)], "length long"), 8)


@pytest.mark.parametrize("most,most_ids", [(20_000, 1 << 24), (4, 1 << 24), (5, 3)])
def test_token_files_round_trip(spark, documents, odd_rows, tokenizer_path, scratch, most, most_ids):
    path = f"{scratch}/files"
    write_token_files(documents(odd_rows), tokenizer_path, path, most=most, most_ids=most_ids)
    rows = with_starts(read_token_files(spark, path).withColumn("n_tokens", F.length("ids") / 4)).collect()
    rows.sort(key=lambda r: r.start)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in rows) == sorted((str(i), np.array(x, "<u4").tobytes()) for i, x in expected_ids(tokenizer_path, odd_rows))
    assert [r.doc_id for r in rows] == [None, None, 1, 2, 3, 4, 4, 5, 6, 7]
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.ids) // 4 for r in rows])[:-1].tolist()
    assert len({r.file for r in rows}) >= len(rows) / (most - 2)
    assert [r.doc_id for r in read_token_files(spark, path, [6]).collect()] == [6]
    write_token_files(documents([]), tokenizer_path, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_files_are_in_order_by_number(spark):
    names = [f"/t/part-{task:05d}-a-b-c{n:03d}.txt" for task, n in [(9999, 0), (10001, 0), (100000, 9), (100000, 10), (100000, 1000)]]
    rows = [(name, 5 * half, 5) for name in names for half in (0, 1)]
    found = with_starts(spark.createDataFrame(rows, "file string, file_start long, n_tokens long").repartition(4)).collect()
    assert [(r.file, r.start) for r in sorted(found, key=lambda r: r.start)] == [(name, 5 * i) for i, (name, _, _) in enumerate(rows)]


def test_damage_is_noticed():
    gap = b"P*M\x18\x00\x00\x00\x00"
    content = b"".join(p + gap for parts in file_parts([([3, None], [np.arange(9, dtype=np.uint32), np.zeros(1, np.uint32)])]) for p in parts)
    file = TokenFile(content)
    assert file.doc_ids == [3, None]
    assert file.ids(0) == np.arange(9, dtype="<u4").tobytes()
    broken = bytearray(content)
    broken[20] ^= 1
    with pytest.raises(Exception, match="damaged|zstd|decompress"):
        TokenFile(bytes(broken)).ids(0)
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(content[:-30])
