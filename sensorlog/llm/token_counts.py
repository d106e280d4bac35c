"""Token totals of a corpus, kept up to date by signed changes.

A store has two tables, both cut by batch. ``ledger`` holds what every change added to or
took from the counts of a document; ``totals`` holds the sums of each batch. Sums over all
batches are the totals of the corpus, so no batch has to touch an earlier one.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the file's name) and ``tokens`` of each text; NULL has none."""
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(rank_file).encode_ordinary
        for batch in batches:
            counts = pa.array([len(encode(t.as_py() or "")) for t in batch["text"]], pa.int64())
            rest = [batch[c] for c in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array([name] * len(counts)), counts], ["doc_id", *GROUP, "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        run, f"doc_id {kind}, source string, lang string, tokenizer string, tokens long"
    )


class TokenStore:
    """The store in folder ``path``, made if it is missing. ``doc_id`` is a long."""

    LEDGER = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, batch string"
    TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, batch string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name, schema in (("ledger", self.LEDGER), ("totals", self.TOTALS)):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(f"{path}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.LEDGER if name == "ledger" else self.TOTALS).parquet(f"{self.path}/{name}")

    def write(self, name: str, rows: DataFrame, batch: str) -> None:
        rows = rows.withColumn("batch", F.lit(batch))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.path}/{name}")

    def commit(self, batch: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> None:
        """Count ``added`` (as from count_tokens) in, and the documents ``removed`` (``doc_id``) out.

        A revised document is in both: its old counts leave and the new ones come in. An id that
        the store does not hold is removed without effect. The batch counts once ``totals`` has
        it; committing it again does nothing, and a commit that broke off is done anew.
        """
        done = self.read("totals").select("batch").distinct()
        if not done.where(F.col("batch") == batch).isEmpty():
            return
        changes = []
        if added is not None:
            changes.append(added.select("doc_id", *GROUP, F.lit(1).cast("long").alias("documents"), "tokens"))
        if removed is not None:
            held = self.read("ledger").join(done, "batch", "left_semi").groupBy("doc_id", *GROUP)
            held = held.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
            ids = removed.select(F.col("doc_id").alias("gone")).distinct()
            held = held.join(ids, F.col("doc_id").eqNullSafe(F.col("gone")), "left_semi")
            changes.append(held.select("doc_id", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens")))
        self.write("ledger", functools.reduce(DataFrame.union, changes), batch)
        sums = self.read("ledger").where(F.col("batch") == batch).groupBy(*GROUP)
        sums = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        # A batch without any effect leaves a row of zeros, which marks it as done.
        mark = self.spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP], F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens"))
        self.write("totals", sums.union(mark), batch)

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer."""
        sums = self.read("totals").groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")


def total_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token totals of all documents, and beside them those of the documents with different texts.

    The first batch counts every document in; the second counts out those whose text an
    earlier document has, which gives ``distinct_documents`` and ``distinct_tokens``. The rank
    file is looked for where TOKENIZER_DIR points unless given.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    docs = read_table(spark, tables_dir, "documents")
    store = TokenStore(spark, scratch_path(spark, "token-counts"))
    store.commit("all-documents", added=count_tokens(docs, rank_file))
    prints = docs.select("doc_id", F.sha2("text", 256).alias("print"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    store.commit("exact-copies", removed=prints.join(first, "print").where("doc_id <> first"))
    counted_in = F.col("batch") == "all-documents"
    return store.read("totals").groupBy(*GROUP).agg(
        *[F.sum(F.when(counted_in, F.col(c)).otherwise(0)).alias(c) for c in ("documents", "tokens")],
        *[F.sum(c).alias(f"distinct_{c}") for c in ("documents", "tokens")],
    ).where("documents > 0")
