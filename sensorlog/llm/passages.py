"""Remove passages that stand earlier in the corpus.

A window of words is filed under its least hash of a few consecutive words, so equal
windows meet in the same shard, and stretches of text that share their hash with no other
need no search. Each shard of the others gets a compressed index, and backward search tells
how much of the text before each word occurs elsewhere. Where very many stretches share a
hash, they are filed again by hashes of more words, in the end of whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .compressed_index import CompressedIndex
from .decontamination import merge_spans
from .repeats import gram_hashes, join_texts, least_ahead
from .staging import written

WIDTH = 20  # words of a window
GRAM = 8  # words that are hashed together
SHARD_WORDS = 1 << 18  # words in the index of a shard
PLACES = ["start", "places", "key", "body", "times"]


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are parted by ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def cut_stretches(words: np.ndarray, width: int, gram: int, longest: int = SHARD_WORDS // 4) -> list[np.ndarray]:
    """Runs of windows with the same least hash of ``gram`` words.

    Returns the first window, the number of windows, the least hash, a hash of all words under
    the run, and whether a window can occur twice in it. If ``gram`` is ``width`` each run has
    one window.
    """
    if len(words) < width:
        return [np.empty(0, np.int64)] * 5
    grams = gram_hashes(words, gram)
    least = least_ahead(grams, width - gram + 1)
    longest = longest if gram < width else 1
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    if np.diff(starts, append=len(least)).max() > longest:
        starts = np.union1d(starts, np.arange(0, len(least), longest))
    counts = np.diff(starts, append=len(least))
    data, runs = memoryview(words.tobytes()), list(zip(starts.tolist(), counts.tolist()))
    bodies = np.fromiter((xxhash.xxh3_64_intdigest(data[8 * a:8 * (a + n + width - 1)]) for a, n in runs), np.uint64, len(runs))
    again = np.zeros(len(runs), np.int64)
    if gram < width and len(np.unique(grams)) < len(grams):
        again[:] = [np.count_nonzero(grams[a:a + n + width - gram] == least[a]) > 1 for a, n in runs]
    return [starts, counts, least[starts].view(np.int64), bodies.view(np.int64), again]


def list_stretches(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Stretches of all texts (``doc_id``, ``print``, ``data``): their place, and PLACES."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [cut_stretches(hash_words(t.as_buffer().to_pybytes()), width, gram) for t in batch["data"]]
            which = pa.array(np.repeat(np.arange(len(cuts)), [len(c[0]) for c in cuts]))
            columns = [pa.array(np.concatenate([c[i] for c in cuts])) for i in range(5)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(which), batch["print"].take(which), *columns], ["doc_id", "print", *PLACES])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, print long, " + ", ".join(f"{c} long" for c in PLACES))


def cut_again(strings: DataFrame, width: int, gram: int) -> DataFrame:
    """Stretches of ``strings`` by hashes of ``gram`` words, with their ``words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = batch["words"].flatten().to_numpy().view(np.uint64), batch["words"].value_lengths().to_numpy().cumsum()
            texts = np.split(values, ends[:-1])
            cuts = [cut_stretches(t, width, gram) for t in texts]
            counts = [len(c[0]) for c in cuts]
            which = pa.array(np.repeat(np.arange(len(cuts)), counts))
            start, *columns = [np.concatenate([c[i] for c in cuts]) for i in range(5)]
            words = [t[a:a + n + width - 1].view(np.int64) for t, c in zip(texts, cuts) for a, n in zip(c[0].tolist(), c[1].tolist())]
            start = start + batch["start"].to_numpy()[which]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(which), batch["print"].take(which), *map(pa.array, (start, *columns)), pa.array(words, pa.list_(pa.int64()))],
                ["doc_id", "print", *PLACES, "words"],
            )

    kind = strings.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in PLACES)
    return strings.select("doc_id", "print", "start", "words").mapInArrow(run, f"doc_id {kind}, print long, {columns}, words array<long>")


def part_copies(stretches: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Stretches that stand earlier as a whole, and those that may hold a window that does.

    The second have ``load``, the words of all different stretches under their ``key``.
    """
    place = F.struct("doc_id", "print", "start")
    words = [F.any_value("words").alias("words")] if "words" in stretches.columns else []
    # Most keys occur once. To drop them first keeps all later steps small.
    keys = stretches.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("times").alias("any")).where("n > 1 OR any > 0")
    stretches = written(stretches.join(keys.select("key"), "key"), "stretches-of-shared-keys")
    firsts = written(stretches.groupBy("key", "body").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"), F.max("places").alias("n"), F.max("times").alias("again"), *words
    ), "first-stretches")
    repeated = firsts.where("copies > 1").select("key", "body", "first")
    copies = stretches.join(repeated, ["key", "body"]).where(~place.eqNullSafe(F.col("first"))).select("doc_id", "print", "start", "places")
    shared = firsts.groupBy("key").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("again").alias("any"), F.sum(F.col("n") + width - 1).alias("load")
    ).where("kinds > 1 OR any > 0")
    unsettled = firsts.join(shared, "key").select("first.*", F.col("n").alias("places"), "key", "load", *["words"] * len(words))
    return copies, unsettled


def take_words(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Add the hashed ``words`` to the ``wanted`` stretches of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, words = [], [], []
            for i, (text, stretches) in enumerate(zip(batch["data"], batch["wanted"].to_pylist())):
                hashes = hash_words(text.as_buffer().to_pybytes()).view(np.int64)
                ids += [i] * len(stretches)
                found += stretches
                words += [hashes[s["start"]:s["start"] + s["places"] + width - 1] for s in stretches]
            columns = [pa.array([s[c] for s in found], pa.int64()) for c in ("start", "places", "key", "load")]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(ids, pa.int64())), batch["print"].take(pa.array(ids, pa.int64())), *columns, pa.array(words, pa.list_(pa.int64()))],
                ["doc_id", "print", "start", "places", "key", "load", "words"],
            )

    by_text = wanted.groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "places", "key", "load")).alias("wanted"))
    same = by_text["doc_id"].eqNullSafe(texts["doc_id"]) & (by_text["print"] == texts["print"])
    rows = by_text.join(texts, same).select(texts["doc_id"], texts["print"], "data", "wanted")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, print long, start long, places long, key long, load long, words array<long>")


def search_shards(strings: DataFrame, width: int) -> DataFrame:
    """Windows of ``strings`` that stand earlier, as ``doc_id``, ``print``, ``start`` and ``places``."""
    def search(shard: pa.Table) -> pa.Table:
        places = [(c, "ascending") for c in ("doc_id", "print", "start")]
        shard = shard.sort_by(places, null_placement="at_start").combine_chunks()
        codes = [shard[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in ("doc_id", "print", "start")]
        shard = shard.filter(np.any([np.diff(c, prepend=-1) != 0 for c in codes], axis=0))  # repeated rows are one text
        lengths = shard["words"].combine_chunks().value_lengths().to_numpy()
        _, symbols = np.unique(shard["words"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        text = np.insert(symbols + 1, np.cumsum(lengths), 0)
        _, number = CompressedIndex(text, width).matching_statistics(width)
        ends = np.flatnonzero(number >= 0)
        _, first = np.unique(number[ends], return_index=True)
        later = np.zeros(len(text) + 1, np.int8)
        later[np.delete(ends, first) - width + 1] = 1
        edges = np.flatnonzero(np.diff(later, prepend=0)).reshape(-1, 2)
        begins = np.cumsum(lengths + 1) - lengths - 1
        which = np.searchsorted(begins, edges[:, 0], "right") - 1
        start = shard["start"].to_numpy()[which] + edges[:, 0] - begins[which]
        taken = shard.select(["doc_id", "print"]).take(pa.array(which))
        return taken.append_column("start", pa.array(start)).append_column("places", pa.array(edges[:, 1] - edges[:, 0]))

    size = strings.agg(F.sum(F.size("words"))).first()[0] or 0
    kind = strings.schema["doc_id"].dataType.simpleString()
    dealt = strings.select("doc_id", "print", "start", "words", F.pmod("key", F.lit(size // SHARD_WORDS + 1)).alias("shard"))
    return dealt.groupBy("shard").applyInArrow(search, f"doc_id {kind}, print long, start long, places long")


def find_earlier_windows(texts: DataFrame, width: int) -> DataFrame:
    """Every window of the texts that stands earlier, as runs of ``places`` from ``start`` on."""
    gram = min(GRAM, width)
    found, unsettled = part_copies(written(list_stretches(texts, width, gram), "word-stretches"), width)
    if gram < width:
        unsettled = take_words(texts, unsettled, width)
    while gram < width:
        strings = written(unsettled, "unsettled-stretches")
        found = found.union(search_shards(strings.where(F.col("load") <= SHARD_WORDS), width))
        large = strings.where(F.col("load") > SHARD_WORDS)
        if large.isEmpty():
            break
        gram = (gram + width + 1) // 2 if width - gram > 2 else width
        copies, unsettled = part_copies(written(cut_again(large, width, gram), "stretch-parts"), width)
        found = found.union(copies)
    return found


def remove_earlier_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every word that lies in a window of ``width`` words which also starts earlier.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``spans`` (``start`` and
    ``end`` of the removed runs, in words) and ``kept`` (the words left, with one space between).
    Earlier is a smaller ``doc_id``, or an earlier start in the same text; windows are judged on
    the texts as they are. NULL has no words. A row that is repeated whole is one document, and
    each of its copies keeps the same.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data")).withColumn("print", F.xxhash64("data"))
    found = written(find_earlier_windows(texts, width), "earlier-windows")
    span = F.struct("start", (F.col("start") + F.col("places") + width - 1).alias("end"))
    spans = found.groupBy("doc_id", "print").agg(F.collect_list(span).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, merged, kept = [], [], []
            for text, spans in zip(batch["data"], batch["spans"].to_pylist()):
                words = text.as_buffer().to_pybytes().split()
                runs = merge_spans([(s["start"], s["end"]) for s in spans or []])
                edges = [0, *[x for run in runs for x in run], len(words)]
                sizes.append(len(words))
                merged.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]))
            runs = pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), runs, texts], ["doc_id", "n_words", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = join_texts(spans, texts, "right").select("doc_id", "data", "spans")
    return rows.mapInArrow(cut, f"doc_id {kind}, n_words long, spans array<struct<start:long,end:long>>, kept string")


def report_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of earlier passages takes from every document."""
    cut = remove_earlier_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
