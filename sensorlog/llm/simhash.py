"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .staging import written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LANES = 4  # fingerprints are tiled by the population counts of four 16-bit lanes
TILE = 4096  # fingerprints in a tile at most


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingles' hashes. Only A-Z are
    lower-cased; a text of fewer words is one shingle, one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (``doc_id``, ``fingerprint`` as a long) of documents (``doc_id``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def connect_tiles(left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Compare every fingerprint of ``left`` with every one of ``right``, bit by bit.

    Returns links (from, to) that join the same groups as all near pairs do, but at most one
    for each fingerprint, so a tile full of near copies does not emit its pairs.
    """
    values = np.concatenate([left, right])
    root = np.arange(len(values))
    for start in range(0, len(left), 256):
        rows, columns = np.nonzero(np.bitwise_count(left[start:start + 256, None] ^ right[None, :]) <= max_bits)
        a, b = rows + start, columns + len(left)
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low != high
            if not open_.any():
                break
            a, b = a[open_], b[open_]
            np.minimum.at(root, high[open_], low[open_])
            while not np.array_equal(root, root[root]):
                root = root[root]
    moved = np.flatnonzero((root != np.arange(len(root))) & (values != values[root]))
    return values[moved], values[root[moved]]


def lane_steps(reach: int, lanes: int = LANES) -> list[tuple[int, ...]]:
    """Differences of lane counts that sum to at most ``reach``, one of each opposite pair."""
    steps = [s for s in itertools.product(range(-reach, reach + 1), repeat=lanes) if sum(map(abs, s)) <= reach]
    return [s for s in steps if s >= (0,) * lanes]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within ``max_bits``.

    Flipping a bit changes one lane's population count by one. So only tiles are compared
    whose lane counts differ by at most ``max_bits`` in sum; the rest are skipped without
    being sent anywhere. Large tiles are cut, and every cut is compared with every other.
    """
    width = 64 // LANES
    mask = (1 << width) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", width * i).bitwiseAND(F.lit(mask))) for i in range(LANES)]
    base = width + 2 * max_bits + 1

    def place(step: tuple[int, ...]) -> int:
        return sum(s * base**i for i, s in enumerate(step))

    tile = sum((c + max_bits) * F.lit(base**i) for i, c in enumerate(counts))
    placed = prints.select("fingerprint", tile.alias("tile"))
    sizes = placed.groupBy("tile").agg(F.count(F.lit(1)).alias("size"))  # at most (width + 1) ** LANES rows
    cut = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / TILE))
    tiles = written(
        placed.join(F.broadcast(sizes), "tile").groupBy("tile", cut.alias("cut")).agg(F.collect_list("fingerprint").alias("prints")),
        "tiles",
    )
    steps = F.array(*[F.lit(place(s)) for s in lane_steps(max_bits)])
    visits = tiles.select("tile", "cut", "prints", F.explode(steps).alias("step"))
    visits = visits.select((F.col("tile") + F.col("step")).alias("tile"), F.col("cut").alias("from_cut"), F.col("prints").alias("visitors"), "step")
    pairs = visits.join(tiles, "tile").where("step <> 0 OR from_cut <= cut").select("visitors", "prints")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.values.to_numpy().view(np.uint64), c.offsets.to_numpy()) for c in (batch["visitors"], batch["prints"])]
            (left, at), (right, to) = sides
            found = [connect_tiles(left[at[i]:at[i + 1]], right[to[i]:to[i + 1]], max_bits) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["src", "dst"])

    return pairs.mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints at most
    ``max_bits`` apart. NULL, empty and blank texts have fingerprint 0 and are linked like
    any other; repeated rows are kept. A component without any ``doc_id`` has a NULL id.
    """
    prints = written(with_fingerprints(docs, shingle_words), "fingerprints")
    firsts = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = groups.join(firsts, "fingerprint")
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = groups.join(smallest, "component").select("fingerprint", "smallest")
    ids = firsts.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(written(ids, "fingerprint-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates for every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, as it is.

    Documents without an id cannot be told apart: all stay if one of them stands for a group.
    """
    # Only ids are grouped. Those to drop are few as a rule, so that the texts can stay where they are.
    stands = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    groups = near_duplicates(docs).groupBy("doc_id").agg(stands.alias("stands"))
    dropped = written(groups.where("NOT stands").select(F.col("doc_id").alias("dropped")), "dropped-documents")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped"]), "left_anti")
