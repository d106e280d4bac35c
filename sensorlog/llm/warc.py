"""Write web pages as WARC archives and read the records back.

A task that reads part of an archive cannot tell a record's first line from the same text
inside a payload. Reading therefore treats every occurrence as a candidate, lets each name
the offset of its successor, and keeps the candidates reachable from the file's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .staging import written

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, the usual form of WARC digests."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def find_revisits(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """Pages whose payload repeats another's: (``page_id``, ``refers_to``).

    Among pages with equal payloads of at least ``smallest_revisit`` bytes, all but the one
    with the smallest id refer to that one. NULL html is an empty payload. A page without
    an id, or repeating the smallest, stays a response.
    """
    digests = written(pages.select("page_id", payload_of(pages).alias("payload")).select(
        "page_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest")
    ), "payload-digests")
    first = digests.where(F.col("size") >= smallest_revisit).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("page_id").alias("copies")
    ).where("copies > 1")
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def payload_of(pages: DataFrame) -> Column:
    return F.coalesce(pages["html"], F.lit("")).cast("binary")


def write_warc(pages: DataFrame, path: str, smallest_revisit: int = 0) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) under the new folder ``path``.

    A revisit keeps the HTTP header, with the payload's length, and leaves the payload out.
    Records end in two line ends, which serve as the text writer's separator, so Spark's
    own committed writer makes the files on any storage.
    """
    # The revisits are written first, so the join broadcasts them only if they are few.
    revisits = written(find_revisits(pages, smallest_revisit), "revisits")
    pages = pages.select("page_id", "url", payload_of(pages).alias("payload")).join(revisits, "page_id", "left")
    end = "\r\n"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(end * 2),
    )
    revisit = F.col("refers_to").isNotNull()
    block_length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    header = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{end}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{end}WARC-Target-URI: "), address,
        F.lit(f"{end}WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload")),
        F.when(revisit, F.concat(F.lit(f"{end}WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))
        .otherwise(""),
        F.lit(f"{end}Content-Type: application/http; msgtype=response{end}Content-Length: "),
        block_length.cast("string"), F.lit(end * 2),
    )
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    pages.select(F.concat(header, http, body).alias("value")).write.text(path, lineSep=RECORD_END)


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Cut the archives at every occurrence of the magic line, one row (``piece``) for each cut.

    ``piece`` is what follows a magic line up to the next; the first of a file is empty.
    ``file``, ``block`` and ``place`` tell the order. Many tasks read the blocks of a file.
    """
    return spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("piece"),
    )


def with_offsets(pieces: DataFrame) -> DataFrame:
    """Add ``start``, the offset of a piece's magic line, and ``stop``, that of the next one.

    Lengths are summed within a block first and then over the blocks of a file.
    """
    blocks = pieces.groupBy("file", "block").agg(F.sum("length").alias("size"))
    before = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col("size")
    blocks = blocks.select("file", "block", before.alias("before"))
    inside = F.sum("length").over(Window.partitionBy("file", "block").orderBy("place"))
    return (
        pieces.withColumn("inside", inside).join(blocks, ["file", "block"])
        .withColumn("stop", F.col("before") + F.col("inside") - F.lit(len(MAGIC)))
        .withColumn("start", F.col("stop") - F.col("length"))
        .where("start >= 0")
        .drop("before", "inside")
    )


def payload_at(piece: Column) -> Column:
    """Offset of the payload in a piece: behind the record's header and the HTTP header."""
    return F.octet_length(F.substring_index(piece, RECORD_END, 2)) + len(RECORD_END)


def reachable_offsets(links: DataFrame) -> DataFrame:
    """The (``file``, ``start``) that can be reached from offset 0 of their file.

    ``links`` holds (``file``, ``start``, ``next``), each start once per file. Every round
    adds what lies one jump ahead of the starts found so far, then doubles the jumps, so a
    file of n records takes about log2(n) rounds.
    """
    jumps = written(links.where("next > start"), "jumps")
    found = written(links.where("start = 0").select("file", "start"), "reached")
    while True:
        ahead = found.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        found = written(found.union(ahead), "reached")
        then = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = written(jumps.join(then, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "jumps")
        if jumps.isEmpty():
            return found.join(links.select("file", "start"), ["file", "start"], "left_semi")


def parse_candidate(piece: Column) -> list[Column]:
    """Read a piece as if a record began there: header fields, payload length and digest."""
    header = F.substring_index(piece, RECORD_END, 1)
    both = F.substring_index(piece, RECORD_END, 2)

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract(header, rf"\n{name}: {pattern}\r?(?:\n|$)", 1)
        return F.when(found != "", found)

    block = field("Content-Length", r"(\d+)").try_cast("long")
    size = block - (payload_at(piece) - F.octet_length(header) - len(RECORD_END))
    payload = F.substring(piece.cast("binary"), payload_at(piece) + 1, F.greatest(size, F.lit(0)).cast("int"))
    return [
        F.regexp_extract(header, r"^WARC-Type: (\w+)", 1).alias("record_type"),
        field("WARC-Record-ID", "<([^>]*)>").alias("record_id"),
        field("WARC-Refers-To", "<([^>]*)>").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(\\w+)").alias("recorded_digest"),
        F.regexp_extract(both, r"\nContent-Length: (\d+)$", 1).try_cast("long").alias("http_length"),
        (F.octet_length(header) + len(RECORD_END) + block).alias("record_length"),
        base32_sha1(payload).alias("digest"),
    ]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of HTTP responses and revisits back, one row each.

    Returns ``file``, ``start`` (the record's offset), ``record_id``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest``. Length and digest are those of
    the full payload: a response's digest is computed from what was read, a revisit's
    is the recorded one.
    """
    pieces = read_pieces(spark, path)
    length = F.octet_length("piece") + F.lit(len(MAGIC)).cast("long")
    narrow = pieces.select("file", "block", "place", length.alias("length"), *parse_candidate(F.col("piece")))
    candidates = written(with_offsets(written(narrow, "warc-pieces")), "warc-candidates")
    candidates = candidates.withColumn("next", F.col("start") + len(MAGIC) + F.col("record_length") + len(RECORD_END))
    starts = reachable_offsets(candidates.select("file", "start", "next").where("next IS NOT NULL"))
    records = candidates.join(starts, ["file", "start"])
    # A record that goes on behind its piece has the magic line in its payload.
    cut = written(records.where("next > stop").select("file", "start"), "cut-records")
    if not cut.isEmpty():
        # Another scan may deal the files to tasks in another way, so its pieces are placed anew.
        again = pieces.join(cut.select("file").distinct(), "file", "left_semi")
        again = written(again.select("file", "block", "place", length.alias("length"), "piece"), "pieces-of-cut-records")
        inner = candidates.join(starts, ["file", "start"], "left_anti").select("file", "start")
        order = Window.partitionBy("file").orderBy("start")
        parts = cut.withColumn("record", F.col("start")).unionByName(inner, allowMissingColumns=True)
        parts = parts.withColumn("record", F.last("record", ignorenulls=True).over(order))
        joined = (
            with_offsets(again).select("file", "start", "piece").join(parts, ["file", "start"])
            .groupBy("file", F.col("record").alias("start"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "piece"))), lambda p: p["piece"]), MAGIC).alias("piece"))
            .select("file", "start", *[c.alias("whole_digest") for c in parse_candidate(F.col("piece"))[-1:]])
        )
        records = records.join(joined, ["file", "start"], "left").withColumn("digest", F.coalesce("whole_digest", "digest"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "file", "start", "record_id", "record_type", "refers_to",
        F.col("http_length").alias("payload_bytes"),
        F.when(revisit, F.col("recorded_digest")).otherwise(F.col("digest")).alias("payload_digest"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back and report each page's record."""
    path = scratch_path(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
