"""Token ids of whole texts with a ready-made byte-level BPE tokenizer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logbook.llm.shared import slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

#: Byte-level BPE names bytes by characters: printable ones by themselves, the rest from U+0100 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
BLANK, LINE_FEED = chr(BYTE_NAMES[32]), chr(BYTE_NAMES[10])
#: Line feeds beside other white space, which are no place to cut a text.
BLANK_LINES = ("\n\n", "\n ", "\r\n", "\n\t", "\t\n")
#: Stands between pieces that are encoded together; such a tokenizer gives it an id of its own.
BETWEEN = "\t"


def text_pieces(text: str) -> list[str]:
    """What stands between the blanks and single line feeds of a text; a line feed stays with what follows it.

    The first piece gets a blank, since it has none before it in the text.  An empty piece is no place to cut
    a text, and stands alone for one whose line feeds follow a blank.
    """
    if " \n" in text:
        return [""]
    if "\n" in text and text[-1] != "\n" and not any(b in text for b in BLANK_LINES):
        text = text.replace("\n", " \n")
    pieces = text.split(" ")
    pieces[0] = " " + pieces[0]
    return pieces


class _Numbers(dict):
    """Numbers new keys as they are looked up and remembers them in ``new``."""

    def __init__(self, keys: list[str] = ()) -> None:
        super().__init__(zip(keys, range(len(keys)), strict=True))
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Encodes texts as a byte-level BPE tokenizer does, but each distinct piece between blanks only once.

    Such a tokenizer never merges across a single blank or line feed between two visible characters, so the
    ids of a text are those of its pieces in a row.  Texts with other white space beside a blank go to the
    tokenizer whole.  ``capacity`` bounds the pieces kept; past it the most used half stays at most.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 600_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.capacity = capacity
        self.pieces = _Numbers()
        self.flat = np.empty(0, np.uint32)
        self.starts = self.sizes = self.uses = np.empty(0, np.int64)
        self.between = self._whole([BETWEEN])[0][0]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] == BLANK or token == LINE_FEED]] = True
        self.marks = {m: (vocabulary[BLANK + m], vocabulary[m]) for m in ".," if BLANK + m in vocabulary}

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters, each with a blank or line feed before it and perhaps a mark after it, and where they start.

        They go to the model many at a time: no token reaches from a word over the next blank or line feed, so
        these show where words start.  Marks are split off by a blank that is then taken away.
        """
        ids: list[int] = []
        for k in range(0, len(words), 64):
            run = "".join([w if w[-1] not in self.marks else f"{w[:-1]} {w[-1]}" for w in words[k : k + 64]])
            named = run.encode().decode("latin-1").translate(BYTE_NAMES)
            ids += [t.id for t in self.tokenizer.model.tokenize(named)]
        flat = np.array(ids, np.uint32)
        opens = self.opens[flat]
        for after_blank, alone in self.marks.values():
            found = flat == after_blank
            flat[found], opens[found] = alone, False
        return flat, np.flatnonzero(opens)

    def _others(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of any kind with a tab before each, and where each piece's ids start."""
        runs = ["".join([BETWEEN + t for t in texts[k : k + 2000]]) for k in range(0, len(texts), 2000)]
        flat = np.array([i for ids in self._whole(runs) for i in ids], np.uint32)
        return flat, np.flatnonzero(flat == self.between) + 1

    def _learn(self) -> None:
        """Encodes the pieces seen for the first time; a size of -1 marks those a text must not be cut at."""
        new, self.pieces.new = self.pieces.new, []
        starts, sizes = np.zeros(len(new), np.int64), np.full(len(new), -1)
        words, spelled, others, texts = [], [], [], []
        for i, key in enumerate(new):
            word = key[1:] if key[:1] == "\n" else key
            if word.isalpha() or word[:-1].isalpha() and word[-1] in self.marks:
                words.append(i)
                spelled.append(key if word is not key else " " + key)
            elif key == " ":  # the first piece of a text that is empty or starts with a blank
                sizes[i] = 0
            elif key and BETWEEN not in key:
                # The first piece of a text is kept with a blank before it, and stands for a piece without one.
                visible = key.strip()
                if visible and (visible == key or key[:1] in " \n" and visible == key[1:]):
                    others.append(i)
                    texts.append(" " + key if visible == key else key.removeprefix(" "))
        held = len(self.flat)
        parts = [self.flat]
        for places, (flat, at), gap in ((words, self._words(spelled), 0), (others, self._others(texts), 1)):
            starts[places] = held + at
            sizes[places] = np.diff(at, append=len(flat) + gap) - gap
            parts.append(flat)
            held += len(flat)
        self.starts = np.concatenate([self.starts, starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(sizes), np.int64)])
        self.flat = np.concatenate(parts)

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def _forget(self) -> None:
        kept = np.flatnonzero((self.uses > 1) & (self.sizes >= 0))
        half = self.capacity // 2
        if len(kept) > half:
            kept = np.sort(kept[np.argpartition(-self.uses[kept], half)[:half]])
        keys = list(self.pieces)
        self.flat, sizes = self._gather(kept), self.sizes[kept]
        self.starts, self.sizes, self.uses = np.cumsum(sizes) - sizes, sizes, self.uses[kept] // 2
        self.pieces = _Numbers([keys[i] for i in kept.tolist()])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids (unsigned 32-bit) of each text, without special tokens added."""
        if len(self.pieces) > self.capacity:
            self._forget()
        numbers = []
        for text in texts:
            pieces = text_pieces(text)
            numbers.append(np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces)))
        if self.pieces.new:
            self._learn()
        self.uses += np.bincount(np.concatenate(numbers), minlength=len(self.uses)) if numbers else 0
        return [
            np.array(self._whole([text])[0], np.uint32) if (self.sizes[own] < 0).any() else self._gather(own)
            for text, own in zip(texts, numbers, strict=True)
        ]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder, kept between tasks."""
    return TextEncoder(tokenizer_json)


def encoded_documents(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(doc ids, token ids with ``end_id`` appended) for bounded runs of rows; null texts count as empty."""
    for batch in slices(batches, "text", 1 << 20):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        ids = encoder(tokenizer_json).encode(texts)
        yield batch.column("doc_id").to_pylist(), [np.append(x, np.uint32(end_id)) for x in ids]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read on the driver and sent with the tasks (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_pieces(documents: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as token sequences of at most ``max_length`` ids.

    Each text is encoded whole and closed with ``end_id``; a null text counts as empty and so gives
    that id alone.  Only longer documents are cut, into full pieces after a first piece with the rest.
    Needs ``doc_id`` and ``text``; other columns are left out.  Null and repeated doc_ids are kept.
    Columns: doc_id, piece (from 0), start (ids of the document before the piece), length, and ids
    (little-endian unsigned 32-bit).
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, encoded in encoded_documents(batches, tokenizer_json, end_id):
            rows = []
            for doc_id, ids in zip(doc_ids, encoded, strict=True):
                first = len(ids) % max_length or max_length
                borders = [0, *range(first, len(ids) + 1, max_length)]
                rows += [(doc_id, k, a, b - a, ids[a:b].astype("<u4").tobytes()) for k, (a, b) in enumerate(zip(borders, borders[1:], strict=False))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)
