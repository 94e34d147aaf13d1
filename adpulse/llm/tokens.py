"""Byte-level BPE encoding and decoding of documents.

The vocabulary is a rank file of byte strings.  The tokenizers library works on
characters, so every byte is written as one printable character (the byte table)
and the ranks become merges: each way to join two tokens into a third, ordered by
the rank of the result.  Decoding maps the characters back to bytes; a character
whose bytes are split over tokens is whole again once the bytes are joined.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from adpulse.llm.storage import read_documents

#: How the vocabulary's authors split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as ``\s`` in the pattern understands it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
#: Punctuation but the apostrophe, which can begin a piece such as ``'s``.
_MARK = r"!-&(-/:-@\[-`{-~"
#: A word or a run of punctuation where the pattern surely ends it, else a coarser piece that
#: the pattern never joins to another: a run of other characters, or white space.
_CHUNK = re.compile(
    f" ?(?:[{_LETTER}]++(?![^{_SPACE}{_MARK}])|[{_MARK}]++(?![^{_SPACE}{_LETTER}])|[^{_SPACE}]+)"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: A piece holds the same bytes twice in a row.
_DOUBLED = re.compile(rb"(?s)(.+?)\1")
#: A word that the pattern keeps in one piece.
_WORD = re.compile(f" ?[{_LETTER}]+")
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 700_000
#: The same for byte-level pieces, as the workers that decode keep theirs beside them.
REMEMBERED_PIECES = 500_000
#: Characters of a longer piece are not remembered.
LONG = 64
#: Rows coded at once, so that a worker holds few texts and ids as Python objects.
ROWS = 1000


def byte_table() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Remembered(dict):
    """A bounded memory of function results for short strings.

    Half of the room is for results used lately and half for those before them, so
    frequent strings stay while rare ones are forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int = REMEMBERED) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.earlier.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONG:
            if 2 * len(self) >= self.limit:
                self.earlier = dict(self)
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one rank file, given as its bytes."""

    _loaded: dict[tuple[int, int], ByteBpe] = {}

    @classmethod
    def load(cls, ranks: bytes) -> ByteBpe:
        """One instance per vocabulary and worker process."""
        key = (len(ranks), hash(ranks))
        if key not in cls._loaded:
            cls._loaded[key] = cls(ranks)
        return cls._loaded[key]

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.table = dict(enumerate(byte_table()))
        to_byte = {c: b for b, c in self.table.items()}
        self.bytes_of = np.full(max(self.ranks.values()) + 1, b"", dtype=object)
        for token, rank in self.ranks.items():
            self.bytes_of[rank] = bytes([to_byte[c] for c in self._written(token)])
        self.lengths = np.array([len(t) for t in self.bytes_of])
        self.pieces = Remembered(self._encode_piece, REMEMBERED_PIECES)

    def _written(self, data: bytes) -> str:
        return data.decode("latin-1").translate(self.table)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Made when first used, as workers that only decode have no need of it."""
        written = {token: self._written(token) for token in self.ranks}
        merges = []
        for token in sorted(self.ranks, key=self.ranks.get):
            cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
            known = [(a, b) for a, b in cuts if a in self.ranks and b in self.ranks]
            known.sort(key=lambda ab: (self.ranks[ab[0]], self.ranks[ab[1]]))
            merges += [(written[a], written[b]) for a, b in known]
        vocabulary = {written[token]: rank for token, rank in self.ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True, cache_capacity=0))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer

    @cached_property
    def model(self) -> models.BPE:
        return self.tokenizer.model

    @cached_property
    def exact(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def _encode_piece(self, piece: str) -> bytes:
        # Equal tokens can come from overlapping pairs only where bytes repeat at
        # once ("ababa"); which pair goes first then depends on the order of merges.
        data = piece.encode()
        if _DOUBLED.search(data):
            ids = self.exact.encode_ordinary(piece)
        elif _WORD.fullmatch(piece):  # nothing to split: the merges alone decide
            ids = [token.id for token in self.model.tokenize(self._written(data))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, _CHUNK.findall(text))), dtype=np.int32)

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character in which each token starts; parts of one character share it."""
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.lengths[ids]) - self.lengths[ids]]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes_of[ids].tolist())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def encode_documents(
    docs: DataFrame, ranks: bytes, offsets: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ids) of every document, with ``offsets`` (code points) if wanted.

    ``ranks`` is the content of a rank file.  Null and empty texts have no tokens;
    strings that look like special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [id_col, "ids", *["offsets"] * offsets]

    def lists(values: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, values)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(shared.value)
        for batch in _parts(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [bpe.encode(t) for t in texts]
            columns = [batch.column(0), lists(ids)]
            if offsets:
                columns.append(lists([bpe.offsets(t, i) for t, i in zip(texts, ids)]))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"{id_col} long, ids array<int>" + ", offsets array<int>" * offsets
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Replace each row's token ids by ``data``, the bytes they stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    encoded = encoded.drop("data")
    kept = [c for c in encoded.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(shared.value)
        for batch in _parts(batches):
            data = [bpe.decode(row.values.to_numpy()) if row.is_valid else b"" for row in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(data, pa.binary())], names=[*kept, "data"])

    rows = encoded.select(*kept, ids_col)
    schema = rows.drop(ids_col).withColumn("data", F.lit(b"")).schema
    return rows.mapInArrow(run, schema)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text, of every document."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode_documents(read_documents(spark, root), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode_documents(encoded, ranks)
    return decoded.withColumn("decoded_sha256", F.sha2("data", 256)).drop("data")
