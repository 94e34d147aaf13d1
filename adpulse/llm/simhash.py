"""Near-duplicate documents by SimHash.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its
word shingles.  Documents whose fingerprints differ in few bits are linked, and
linked documents form components.

Links are found by pigeonring filtering.  Lay the 64 bits out as a ring of
``max_bits + 1`` segments.  If two fingerprints differ in at most ``max_bits``
bits, some segment starts a chain in which every run of 1, 2, 3, ... segments
stays within its proportional share of the budget: the first segment is equal,
the first two differ in at most one bit, and so on.  The first two conditions
are looked up with an equality join (one side lists the one-bit neighbours of
the second segment); the longer runs and the full distance are checked on the
candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.storage import read_documents, stored

SEED = 42
#: Shingles hashed at once, so that memory stays flat on very long texts.
CHUNK = 1 << 18
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of one text, as an unsigned 64-bit integer.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    A text with fewer words than a shingle is one shingle; a text without words,
    or a missing one, has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(tokens) - width + 1].tolist()
    stops = ends[width - 1 :].tolist()
    joined = b" ".join(tokens)
    digest = xxhash.xxh64_intdigest
    counts = np.zeros((8, 256), dtype=np.int64)
    lanes = np.arange(8, dtype=np.int64) * 256
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK], stops[at : at + CHUNK])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], dtype="<u8")
        lane_bytes = hashes.view(np.uint8).reshape(-1, 8) + lanes
        counts += np.bincount(lane_bytes.ravel(), minlength=2048).reshape(8, 256)
    majority = (counts @ _BITS).ravel() * 2 > len(starts)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_py(), words) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"]
            )

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"{id_col} long, fingerprint long")


def _ring(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(value, first: int, width: int):
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))


def _key(own, following, start: int):
    return F.shiftleft(own.bitwiseOR(following), 5).bitwiseOR(F.lit(start))


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has one long column ``fingerprint`` without repeats.
    """
    ring = _ring(max_bits)
    fp = F.col("fingerprint")
    index, probe, chains = [], [], []
    for i, (first, width) in enumerate(ring):
        after, after_width = ring[(i + 1) % len(ring)]
        own = F.shiftleft(_segment(fp, first, width), after_width)
        following = _segment(fp, after, after_width)
        index.append(_key(own, following, i))
        probe += [_key(own, following.bitwiseXOR(F.lit(flip)), i) for flip in (0, *(1 << b for b in range(after_width)))]
        covered = 0
        masks = []
        for step in range(len(ring)):
            start, size = ring[(i + step) % len(ring)]
            covered |= ((1 << size) - 1) << start
            masks.append(covered - (1 << 64) if covered >> 63 else covered)
        chains.append(masks)
    left = prints.select(fp.alias("a"), F.explode(F.array(*index)).alias("key"))
    right = prints.select(fp.alias("b"), F.explode(F.array(*probe)).alias("key"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    start = F.col("key").bitwiseAND(F.lit(31)).cast("int")
    close = F.col("a") < F.col("b")
    for step in range(2, len(ring)):  # runs of 3 segments and more; the last run is the whole ring
        mask = F.get(F.array(*[F.lit(masks[step]) for masks in chains]), start)
        close = close & (F.bit_count(differing.bitwiseAND(mask)) <= step)
    # Spark takes each side for as small as the fingerprints, but it has many rows for each of them.
    return left.join(right.hint("merge"), "key").where(close & (F.bit_count(differing) <= max_bits)).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    ``fingerprint`` is a signed long and ``component_id`` the smallest id that is
    reachable over links of at most ``max_bits`` differing bits.  Documents without
    words (null, empty or white space) share fingerprint zero and so are linked.
    """
    prints = stored(add_fingerprints(docs, words, id_col, text_col), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint_classes")
    links = link_fingerprints(classes.select("fingerprint"), max_bits)
    # The classes are nearly as many as the documents and take several times their stored size in
    # memory, so no join may gather them in Spark's driver for a broadcast.
    ends = (
        links.join(classes.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("x")).hint("merge"), "a")
        .join(classes.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("y")).hint("merge"), "b")
        .select("x", "y")
    )
    roots = connected_components(ends).withColumnRenamed("node", "first_id")
    placed = classes.join(roots.hint("merge"), "first_id", "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("component_id")
    )
    return prints.join(placed.hint("merge"), "fingerprint").select(id_col, "fingerprint", "component_id")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read_documents(spark, root), words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
