"""Packing tokenized documents into sequences of fixed capacity by minimum bin slack.

Documents longer than a sequence are cut; all other documents stay whole.  For each
sequence, a subset-sum search over the available lengths finds the fullest feasible
combination, which is then removed.  Only lengths matter to the search, so it works
on their histogram: at most one entry per token count, whatever the corpus.  Each
combination is used as often as its lengths last, and every piece then finds its
place from its number among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.numbering import number_by_length
from adpulse.llm.storage import read_documents, stored
from adpulse.llm.tokens import Remembered, byte_table

#: Lower-case letters below U+0100; the tokenizer splits no run of them.
_LETTERS = "a-zªµºß-öø-ÿ"
#: Letters and the punctuation after them, which the tokenizer always parts.
_ENDING = re.compile(f"([{_LETTERS}]+)([!-&(-/:-@\\[-`{{-~]+)")
_WORD = re.compile(f"[{_LETTERS}]+")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordBpe:
    """A tokenizer whose tokens never reach over a space, with its results remembered."""

    _loaded: dict[int, WordBpe] = {}

    @classmethod
    def load(cls, definition: str) -> WordBpe:
        key = hash(definition)
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.table = dict(enumerate(byte_table()))
        self.words = Remembered(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        if word and max(word) < "Ā":  # letter case is no matter, so "The" is looked up as "the"
            lower = word.lower()
            if lower != word:
                return self.words[lower]
            if _WORD.fullmatch(word):  # nothing to normalize or split: the merges alone decide
                plain = word if word.isascii() else word.encode().decode("latin-1").translate(self.table)
                return _packed([token.id for token in self.model.tokenize(plain)])
            if ending := _ENDING.fullmatch(word):
                return self.words[ending[1]] + self.words[ending[2]]
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(
    docs: DataFrame,
    definition: str,
    capacity: int = 2048,
    separator: int = 0,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, piece, start, length, ids_crc32) and, if wanted, the token ids of every piece.

    ``definition`` is the content of a tokenizer file that lower-cases text and drops
    white space.  The separator ends each document, so a null or empty text is one
    piece of length 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    end = np.array([separator], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe.load(shared.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = bpe.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    own = [np.frombuffer(part, dtype="<u4").astype(np.int32)] if keep_ids else []
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), *own))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = f"{id_col} long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The largest available length with the lengths that fill up its sequence best.

    Bit s of ``reached`` says that some of the lengths seen so far add up to s.
    """
    lengths = sorted(counts, reverse=True)
    chosen = {lengths[0]: 1}
    room = capacity - lengths[0]
    limit = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in lengths:
        left = min(counts[length] - (length == lengths[0]), room // length if length else 0)
        share = 1
        while left > 0 and not reached >> room & 1:
            taken = min(share, left)
            steps.append((length, taken, reached))
            reached |= (reached << (length * taken)) & limit
            left -= taken
            share *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    Rows (length, first number, first sequence, pieces per sequence, offset): from
    ``first number`` on, pieces of this length fill consecutive sequences.
    """
    counts = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], sequence, n, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    (id, piece) must be unique.  Columns with the added names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # A row per token count: a histogram, not the pieces.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 44) | plan[:, 1]
    numbered = number_by_length(pieces, counts, [id_col, "piece"])
    kept = [c for c in numbered.columns if c != "__number"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "__number"))
            row = plan[np.searchsorted(keys, (length.astype(np.int64) << 44) | number, side="right") - 1]
            times, slot = np.divmod(number - row[:, 1], row[:, 3])
            added = [pa.array(row[:, 2] + times), pa.array(row[:, 4] + slot * length)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), *added], names=[*kept, "sequence_id", "offset"]
            )

    empty = F.lit(0).cast("long")
    schema = numbered.select(*kept).withColumns({"sequence_id": empty, "offset": empty}).schema
    return numbered.mapInArrow(place, schema)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    pieces = token_pieces(read_documents(spark, root), read_tokenizer(tokenizer_dir), capacity=2048)
    packed = pack(stored(pieces, "token_pieces"), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
