"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .fm_index import FMIndex

WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text searched for in one pass over the documents
SHARD_WORDS = 1 << 20  # indexed words of a shard of documents, but for a longer document
LEAKS = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"

# Words are runs of digits, letters a to z and all characters beyond ASCII. In UTF-8 those
# are bytes; every other byte becomes a space and A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Phrases:
    """The windows of benchmark items, as rows of word numbers grouped by length."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)]
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                owners.setdefault(tuple(words[i:i + window]), set()).update([] if item is None else [str(item)])
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for phrase in owners:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(p, np.int64), [sorted(owners[x]) for x in p]) for _, p in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    def search(self, documents: list[np.ndarray]) -> list[tuple[list[tuple[int, int]], set[str]]]:
        """For each document (word numbers, 0 for unknown words): merged spans and the items found."""
        hits: list[list[tuple[int, int]]] = [[] for _ in documents]
        items: list[set[str]] = [set() for _ in documents]
        text, origin = passages(documents, self.shortest)
        if len(text):
            index = FMIndex(text, len(self.numbers))
            starts = np.cumsum([0, *map(len, documents)])
            for phrases, owners in self.groups:
                low, high = index.count(phrases)
                sizes = high - low
                which = np.repeat(np.arange(len(phrases)), sizes)
                rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
                places = origin[index.locate(rows)]
                for phrase, place in zip(which.tolist(), places.tolist()):
                    document = int(np.searchsorted(starts, place, "right")) - 1
                    at = int(place - starts[document])
                    hits[document].append((at, at + phrases.shape[1]))
                    items[document].update(owners[phrase])
        return [(merge_spans(h), i) for h, i in zip(hits, items)]


def passages(documents: list[np.ndarray], shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """What an index has to hold: runs of known words long enough for a phrase, each ended by 0.

    Also returns where each symbol stands in the documents laid end to end.
    """
    words = np.concatenate([np.r_[d, 0] for d in documents]) if documents else np.empty(0, np.int64)
    origin = np.arange(len(words)) - np.repeat(np.arange(len(documents)), [len(d) + 1 for d in documents])
    ends = np.flatnonzero(words == 0)
    starts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
    long = ends - starts >= max(shortest, 1)
    edge = np.zeros(len(words) + 1, np.int64)
    edge[starts[long]] += 1
    edge[ends[long] + 1] -= 1
    kept = np.cumsum(edge[:-1]) > 0
    return words[kept], origin[kept]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans (from, to) that overlap or touch."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """The items (``item_id``, ``text``) in blocks that fit into memory."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r["item_id"], r["text"]) for r in part.toLocalIterator()]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, name: str = "leaks") -> DataFrame:
    """Add the column ``name`` to documents: struct of ``n_words``, ``spans`` and ``items``.

    ``spans`` are the merged runs of words (``start``, ``end``) that lie in an occurrence of
    ``window`` consecutive words of a benchmark item, or of all words of a shorter item.
    ``items`` are the ids of the items found, as text, without repeats. A NULL text has no
    words, an item without words is never found, one without an id counts only for spans.
    An input column of that name is replaced.

    Documents are indexed in shards as they are read, and all phrases of a block of the
    benchmark are searched for at once. A benchmark beyond one block takes a search for each.
    """
    found = docs.withColumn(name, F.lit(None).cast(LEAKS))
    blocks = broadcast_phrases(docs.sparkSession, benchmark, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(name)
            leaks = pa.array(find_leaks(batch["text"], blocks), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), leaks)

    return found.mapInArrow(run, found.schema)


def broadcast_phrases(spark: SparkSession, benchmark: DataFrame, window: int) -> list[Broadcast]:
    return [spark.sparkContext.broadcast(Phrases(items, window)) for items in benchmark_blocks(benchmark)]


def search_texts(texts: pa.Array, phrases: Phrases) -> list[tuple[int, tuple[list[tuple[int, int]], set[str]]]]:
    """Search texts shard by shard: for each its number of words, with the merged spans and the items found."""
    rows, shard, size = [], [], 0
    number = phrases.numbers.get
    for text in texts:
        words = split_words(text.as_py())
        shard.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        size += len(words)
        if size >= SHARD_WORDS:
            rows += zip(map(len, shard), phrases.search(shard))
            shard, size = [], 0
    return rows + list(zip(map(len, shard), phrases.search(shard)))


def find_leaks(texts: pa.Array, blocks: list[Broadcast]) -> list[dict]:
    """What texts share with any block of the benchmark, joined for each text."""
    leaks = []
    for found in zip(*[search_texts(texts, phrases.value) for phrases in blocks]):
        spans = merge_spans([span for _, (spans, _) in found for span in spans])
        items = set().union(*[items for _, (_, items) in found])
        leaks.append({"n_words": found[0][0], "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})
    return leaks


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Cut the words of ``spans`` out of ``text``, with all that stands between them."""
    data = text.encode("utf-8", "surrogatepass")
    plain = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, plain, False].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, last in spans:
        kept.append(data[at:starts[first]])
        at = ends[last - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the passages they share with the benchmark; other columns stay.

    A text is searched and cut by the same Python process, so an executor holds it once.
    """
    blocks = broadcast_phrases(docs.sparkSession, benchmark, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                remove_spans(text.as_py(), [(s["start"], s["end"]) for s in leak["spans"]]) if leak["spans"] else text.as_py()
                for text, leak in zip(batch["text"], find_leaks(batch["text"], blocks))
            ]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def report_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the words and items it shares with the benchmark."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
