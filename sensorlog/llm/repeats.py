"""Remove long strings that occur more than once in a corpus, wherever they stand.

A 200-byte string is filed under its least hash of 32 bytes. Equal strings have equal
hashes, so the corpus falls apart into small groups of text stretches that can be searched
for repeats on their own, and stretches that share their hash with no other are done. A
common line brings all its surroundings into one group. Such a group is filed again by
hashes of more bytes, which reach beyond the line, and in the end by whole strings.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bwt import repeated_windows
from .decontamination import merge_spans
from .staging import written

WIDTH = 200
GRAM = 32  # bytes that are hashed together
NARROWER = 4  # part of the places for these bytes in a string that is left when a group is filed again
GROUP_BYTES = 1 << 16  # text that is merged in one group
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RUN = pa.struct([("low", pa.int64()), ("high", pa.int64())])


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place on."""
    values, width = data.astype(np.uint64), 1
    for factor in itertools.cycle(FACTORS):
        if width == size:
            return values
        step = min(width, size - width)
        values = values[:-step] * np.uint64(factor) + values[step:]
        values ^= values >> np.uint64(29)
        width += step


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


def cut_stretches(text: bytes, width: int, gram: int = GRAM) -> list[np.ndarray]:
    """Runs of places whose strings of ``width`` bytes have the same least hash.

    Returns first place, number of places, least hash, a hash of all bytes under the run, and
    how often the least hash occurs there. Only if that is twice can the run repeat itself.
    No run has more than GROUP_BYTES places, and if ``gram`` is ``width``, each has one.
    """
    if len(text) < width:
        return [np.empty(0, np.int64)] * 5
    grams = gram_hashes(np.frombuffer(text, np.uint8), gram)
    least = least_ahead(grams, width - gram + 1)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    longest = GROUP_BYTES if gram < width else 1
    if np.diff(np.r_[starts, len(least)]).max() > longest:
        starts = np.union1d(starts, np.arange(0, len(least), longest))
    counts = np.diff(np.r_[starts, len(least)])
    runs = list(zip(starts.tolist(), counts.tolist()))
    bodies = np.array([xxhash.xxh3_64_intdigest(text[a:a + n + width - 1]) for a, n in runs], np.uint64)
    times = np.array([np.count_nonzero(grams[a:a + n + width - gram] == least[a]) for a, n in runs])
    return [starts, counts, least[starts].view(np.int64), bodies.view(np.int64), times]


def list_stretches(rows: DataFrame, width: int) -> DataFrame:
    """Stretches of all texts: ``doc_id``, ``print``, ``start``, ``places``, ``key``, ``body``, ``times``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [cut_stretches(t.as_buffer().to_pybytes(), width) for t in batch["data"]]
            which = pa.array(np.repeat(np.arange(len(cuts)), [len(c[0]) for c in cuts]))
            columns = [np.concatenate([c[i] for c in cuts]) for i in range(5)]
            ids = [batch["doc_id"].take(which), batch["print"].take(which)]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], ["doc_id", "print", "start", "places", "key", "body", "times"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, print long, start long, places long, key long, body long, times long")


def find_shared(strings: DataFrame, width: int) -> DataFrame:
    """Strings (``key``, ``body``, ``copies``, ``times``, ``places``) that may hold a repeat.

    Adds ``whole``, if it is known that all of the string is repeated, and ``load``, the bytes
    of all different strings of the key.
    """
    shared = strings.groupBy("key").agg(
        F.sum("copies").alias("total"), F.count(F.lit(1)).alias("kinds"), F.max("times").alias("most"),
        F.sum(F.col("places") + width).alias("load"),
    ).where("total > 1 OR most > 1")
    return strings.join(shared.select("key", "kinds", "load"), "key").withColumn("whole", F.expr("kinds = 1 AND copies > 1")).drop("kinds")


def merge_groups(strings: DataFrame, groups: int, width: int) -> DataFrame:
    """Repeated runs (``low``, ``high``) in stretches (``key``, ``body``, ``copies``, ``bytes``)."""
    def merge(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        runs = repeated_windows(group["bytes"].to_pylist(), group["copies"].to_pylist(), width)
        which = pa.array([i for i, r in enumerate(runs) for _ in r], pa.int64())
        flat = np.array([x for r in runs for x in r], np.int64).reshape(-1, 2)
        return pa.table([group["key"].take(which), group["body"].take(which), flat[:, 0], flat[:, 1]], ["key", "body", "low", "high"])

    return strings.groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInArrow(merge, "key long, body long, low long, high long")


def fold_stretches(cut: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, list[tuple[int, int]]]:
    """The different stretches of a text, how often each occurs there, and the places of those that occur again."""
    starts, places, _, bodies, _ = cut
    _, firsts, which, found = np.unique(bodies, return_index=True, return_inverse=True, return_counts=True)
    many = found[which] > 1
    again = merge_spans(list(zip(starts[many].tolist(), (starts + places)[many].tolist())))
    return [c[firsts] for c in cut], found, again


def cut_again(strings: DataFrame, width: int, gram: int) -> DataFrame:
    """Stretches of ``strings`` by the least hash of ``gram`` bytes.

    ``whose`` and ``start`` tell where a stretch lies. It has its ``bytes`` unless it is a
    single string of ``width`` bytes, which its two hashes identify. A stretch that occurs
    again in its string, as in a line said over and over, is one row with more ``copies``. All
    its places are repeated, and one row of the string has them in ``again`` (``low``, ``high``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                part = batch.slice(low, 100)
                texts = part["bytes"].to_pylist()
                cuts, found, again = zip(*[fold_stretches(cut_stretches(t, width, gram)) for t in texts])
                which = pa.array(np.repeat(np.arange(len(cuts)), [len(c[0]) for c in cuts]))
                starts, places, keys, bodies, times = [np.concatenate([c[i] for c in cuts]) for i in range(5)]
                copies = part["copies"].to_numpy().repeat([len(c[0]) for c in cuts]) * np.concatenate(found)
                runs = [None] * len(starts)
                for a, at in zip(again, np.cumsum([0, *[len(c[0]) for c in cuts]]).tolist()):
                    if a:
                        runs[at] = [{"low": x, "high": y} for x, y in a]
                data = [None] * len(starts) if gram == width else [
                    t[a:a + n + width - 1] for t, c in zip(texts, cuts) for a, n in zip(c[0].tolist(), c[1].tolist())
                ]
                whose = pa.StructArray.from_arrays([part["key"].take(which), part["body"].take(which)], ["key", "body"])
                columns = [whose, *map(pa.array, (copies, starts, places, keys, bodies, times)), pa.array(data, pa.binary()), pa.array(runs, pa.list_(RUN))]
                yield pa.RecordBatch.from_arrays(columns, ["whose", "copies", "start", "places", "key", "body", "times", "bytes", "again"])

    return strings.select("key", "body", "copies", "bytes").mapInArrow(
        run, "whose struct<key:long,body:long>, copies long, start long, places long, key long, body long, times long, bytes binary, "
        "again array<struct<low:long,high:long>>"
    )


def search_strings(strings: DataFrame, width: int, gram: int = GRAM) -> DataFrame:
    """Repeated runs (``key``, ``body``, ``low``, ``high``) in strings (with ``copies``, ``load``, ``bytes``).

    Strings are merged with those of their key, but where these have more than GROUP_BYTES
    together, they are filed again under hashes of more bytes. Each time a hash has a quarter
    of the places in a string that it had before, so few pieces are made at once, and those
    that reach into unlike surroundings drop out before they are cut further.
    """
    strings = written(strings.select("key", "body", "copies", "load", "bytes"), "searched-strings")
    small, large = strings.where(F.col("load") <= GROUP_BYTES), strings.where(F.col("load") > GROUP_BYTES)
    size = small.agg(F.sum(F.length("bytes"))).first()[0] or 0
    runs = merge_groups(small, size // GROUP_BYTES + 1, width)
    if large.isEmpty():
        return runs
    gram = width - (width - gram) // NARROWER
    parts = written(cut_again(large, width, gram), "parts")
    counted = parts.groupBy("key", "body", "places", "bytes").agg(F.sum("copies").alias("copies"), F.max("times").alias("times"))
    whole = [F.lit(0).cast("long").alias("low"), F.col("places").alias("high")]
    if gram == width:
        found = counted.where("copies > 1").select("key", "body", *whole)
    else:
        shared = written(find_shared(counted, width), "shared-parts")
        found = shared.where("whole").select("key", "body", *whole).union(search_strings(shared.where("NOT whole"), width, gram))
    found = parts.join(found, ["key", "body"]).select("whose.*", F.col("start") + F.col("low"), F.col("start") + F.col("high"))
    return runs.union(found).union(parts.select("whose", F.explode("again").alias("again")).select("whose.*", "again.*"))


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every byte out of the texts that lies in a repeated string of ``width`` bytes.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``spans`` (``start``,
    ``end`` of the removed runs) and ``kept`` (the bytes left, which may split a character).
    Repeats are judged on the texts as they are, also within one text. NULL is an empty text;
    repeated rows are copies of each other.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", data.alias("data")).withColumn("print", F.xxhash64("data"))
    stretches = written(list_stretches(rows, width), "stretches")
    # Equal stretches are one string with a count, whatever the number of copies.
    place = F.struct("doc_id", "print", "start", "places")
    strings = stretches.groupBy("key", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.max("times").alias("times"), F.max("places").alias("places"), F.min(place).alias("place")
    )
    strings = written(find_shared(written(strings, "strings"), width), "shared-strings")
    alone = strings.where("whole").select("key", "body", F.lit(0).cast("long").alias("low"), F.col("places").alias("high"))

    wanted = strings.where("NOT whole").select("place.*", "key", "body", "copies", "load")
    wanted = wanted.groupBy("doc_id", "print").agg(F.collect_list(F.struct("key", "body", "copies", "load", "start", "places")).alias("w"))
    wanted = join_texts(wanted, rows, "inner").select("data", F.explode("w").alias("w"))
    piece = F.substring("data", F.col("w.start").cast("int") + 1, F.col("w.places").cast("int") + width - 1)
    merged = search_strings(wanted.select("w.key", "w.body", "w.copies", "w.load", piece.alias("bytes")), width)

    runs = written(alone.union(merged), "repeated-runs")
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + width - 1).alias("end"))
    spans = stretches.join(runs, ["key", "body"]).groupBy("doc_id", "print").agg(F.collect_list(span).alias("spans"))
    return cut_spans(join_texts(written(spans, "spans"), rows, "right").select("doc_id", "data", "spans"))


def join_texts(found: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join what was found with the texts it was found in; a NULL ``doc_id`` is an id like any other."""
    same = found["doc_id"].eqNullSafe(rows["doc_id"]) & (found["print"] == rows["print"])
    return found.join(rows, same, how).select(rows["doc_id"], rows["data"], *[found[c] for c in found.columns if c not in ("doc_id", "print")])


def cut_spans(texts: DataFrame) -> DataFrame:
    """Merge the ``spans`` of each text and cut them out of its bytes (``data``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, merged, kept = [], [], []
            for data, spans in zip(batch["data"].to_pylist(), batch["spans"].to_pylist()):
                spans = merge_spans([(s["start"], s["end"]) for s in spans or []])
                edges = [0, *[x for span in spans for x in span], len(data)]
                sizes.append(len(data))
                merged.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            arrays = [pa.array(sizes, pa.int64()), pa.array(merged, pa.list_(SPAN)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "n_bytes", "spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def report_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated strings takes from every document."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
