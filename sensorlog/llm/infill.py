"""Rearrange texts so that a model learns to fill in the middle.

A text is cut at two line ends into prefix, middle and suffix, and the middle goes last.
The line ends are kept as a compressed set of offsets that finds its n-th member quickly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
CHUNK = 1 << 16  # offsets that share a container
BITMAP_BYTES = CHUNK // 8


class ArrayContainer:
    """Few offsets, as they are."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """Many scattered offsets, one bit for each possible one, counted up to each word of 64 bits."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(CHUNK, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ranks = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.ranks, rank, "right"))
        left = rank - (int(self.ranks[word - 1]) if word else 0)
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[left])


class RunContainer:
    """Offsets in rows without gaps: the first of each row, and how many stand before it."""

    def __init__(self, low: np.ndarray, begins: np.ndarray):
        self.starts, self.ranks = low[begins], begins

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.ranks, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.ranks[run])


class BoundarySet:
    """Ascending offsets in containers of 65,536, each kept in the form that takes least room."""

    def __init__(self, offsets: np.ndarray):
        high = offsets // CHUNK
        begins = np.flatnonzero(np.r_[True, high[1:] != high[:-1]])
        self.bases = high[begins] * CHUNK
        self.ends = np.r_[begins[1:], len(offsets)]  # members up to and with each container
        self.containers = [self.pack(offsets[a:b] % CHUNK) for a, b in zip(begins, self.ends)]

    @staticmethod
    def pack(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
        begins = np.flatnonzero(np.r_[True, np.diff(low) != 1])
        if 4 * len(begins) < min(2 * len(low), BITMAP_BYTES):
            return RunContainer(low, begins)
        return ArrayContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)

    def __len__(self) -> int:
        return int(self.ends[-1])

    def select(self, rank: int) -> int:
        """The member that has ``rank`` smaller ones."""
        which = int(np.searchsorted(self.ends, rank, "right"))
        before = int(self.ends[which - 1]) if which else 0
        return int(self.bases[which]) + self.containers[which].select(rank - before)


def line_boundaries(text: np.ndarray) -> BoundarySet:
    """Where lines of a text (as bytes) start or end, from 0 to its length."""
    ends = np.flatnonzero(text == ord("\n")) + 1
    last = [] if not len(text) or text[-1] == ord("\n") else [len(text)]
    return BoundarySet(np.r_[0, ends, last].astype(np.int64))


def draws(key: Column, seed: int) -> Column:
    """Four random numbers below 2 ** 32 that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def rearrange_texts(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, marks: Sequence[str] = MARKS
) -> DataFrame:
    """Cut every text at two random line ends and put its middle last.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these
    as ``spm`` (suffix, prefix, middle) and the others as ``psm``. The rest is ``plain``, and so
    are empty texts, NULL (as an empty one) and texts that hold a mark. Repeated rows are cut
    alike, since the draws depend on ``doc_id`` alone; a NULL id is one like any other.
    """
    if any(a[-i:] == b[:i] for a in marks for b in marks for i in range(1, min(len(a), len(b)))):
        raise ValueError("marks must not overlap each other")
    before_prefix, before_suffix, before_middle = [m.encode() for m in marks]

    def cut(text: bytes, h: list[int]) -> tuple:
        lines = line_boundaries(np.frombuffer(text, np.uint8))
        n = len(lines) - 1
        if not text or h[2] % 100 >= rate or any(m.encode() in text for m in marks):
            return n, "plain", None, None, text
        first, second = [lines.select(k) for k in sorted((h[0] % (n + 1), h[1] % (n + 1)))]
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        form = "spm" if h[3] % 100 < suffix_first else "psm"
        parts = [before_prefix, prefix, before_suffix, suffix] if form == "psm" else [before_suffix, suffix, before_prefix, prefix]
        return n, form, len(prefix.decode()), len(middle.decode()), b"".join([*parts, before_middle, middle])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_buffer().to_pybytes() for t in batch["text"])
            n, form, prefix, middle, output = zip(*map(cut, texts, batch["h"].to_pylist()))
            arrays = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            output = pa.array(output, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *arrays, output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draws(F.col("doc_id"), seed).alias("h"))
    return rows.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``rearrange_texts`` made ``output`` from."""
    p, s, m = map(F.lit, marks)

    def between(start: Column, end: Column) -> Column:
        return F.split_part(F.split_part(output, start, F.lit(2)), end, F.lit(1))

    middle = F.split_part(output, m, F.lit(2))
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    rows = rearrange_texts(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
