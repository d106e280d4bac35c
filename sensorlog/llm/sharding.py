"""Assign records to weighted shards by rendezvous hashing of a stable key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import written


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins ``key``; shard i wins in proportion to weights[i].

    Every shard draws a score from the hash of its number and the key, and the highest
    score wins. The scores of the other shards do not depend on a shard that is added,
    removed or given another weight, so records only move into or out of that shard.
    A NULL key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.xxhash64(F.lit(shard), key).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def number_slots(rows: DataFrame, shard: str, rows_per_block: int = 10_000) -> DataFrame:
    """Add ``slot``: the place of each row in its shard, from 0 without gaps.

    Rows of a shard are dealt by hash into blocks of about ``rows_per_block``; a block is
    numbered by itself and starts where the blocks before it end, so no task sees a whole
    shard. Equal rows are counted first and given a run of slots, so that no repeated row
    can fill a block. Every column takes part in the order and must be sortable.
    """
    columns = rows.columns
    counted = written(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), "shard-rows")
    blocks = counted.count() // rows_per_block + 1
    placed = counted.withColumn("_block", F.pmod(F.xxhash64(*columns), F.lit(blocks)))
    sizes = placed.groupBy(shard, "_block").agg(F.sum("_copies").alias("_size"))
    sizes = sizes.selectExpr(
        f"`{shard}` AS _shard", "_block AS _of",
        f"sum(_size) OVER (PARTITION BY `{shard}` ORDER BY _block) - _size AS _start",
    )
    order = ", ".join(f"`{c}`" for c in columns)
    numbered = placed.withColumn(
        "_before", F.expr(f"sum(_copies) OVER (PARTITION BY `{shard}`, _block ORDER BY {order}) - _copies")
    )
    first = F.col("_start") + F.col("_before")
    return (
        numbered.join(sizes, (F.col(shard) == F.col("_shard")) & (F.col("_block") == F.col("_of")))
        .select(*columns, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias("slot"))
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into equally weighted shards by ``doc_id``.

    ``size`` is the text's UTF-8 length plus 1, ``slot`` the document's place in its shard
    and ``grown_shard`` where it would be with one more shard. A NULL text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    dealt = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(dealt, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
