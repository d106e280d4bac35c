"""From landed raw lines to typed readings: selection, validation, parsing, rejects."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import json as J
from ..functions.text import strip_ws
from ..functions.timestamps import wall_clock_ts
from ..schema import READING_COLUMNS, READING_FIELDS

LANDING_ROOT = "/landing/"

# Typed columns computed in one step. The JVM only interprets the code of a step that converts
# all of them, as it is too long to be compiled.
COLUMNS_AT_ONCE = 10


def station_file_pattern(root: str = LANDING_ROOT) -> str:
    """Paths of log files in station folders: ``{root}wx_*/.../*.txt``, case-sensitive."""
    return "^" + re.escape(root.rstrip("/") + "/") + r"wx_[^/]*/(?:.*/)?[^/]*\.txt\z"


def scan_ndjson(lines: DataFrame, root: str = LANDING_ROOT, keep: list[str] | None = None) -> DataFrame:
    """Lines of log files in the landing zone's station folders, at any depth.

    Keeps rows whose path is ``{root}F/.../N`` with F starting ``wx_`` and N ending
    ``.txt``; decoys such as ``*.txt.bak``, ``*.TXT`` or ``{root}tmp/`` are skipped.
    Lines are copied untouched and duplicates are kept. The decision depends on the
    path alone. ``keep`` names extra columns to carry along (such as ``landed_at``).
    """
    return lines.where(F.col("path").rlike(station_file_pattern(root))).select("path", "line_no", "line", *(keep or []))


def evaluate_once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    The value is produced by a one-element generator. The optimizer cannot substitute
    a generator's output by its expression, so a later filter on the column is not
    pushed below this step and re-evaluated there. Used for the JSON parse, the most
    expensive expression of the ingest path.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols, F.inline(F.array(F.struct(expr.alias(name)))))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread batch lines over tasks that each hold a bounded amount of text.

    Log lines shrink to a small part of their size in Parquet, so a split of a usual size can
    hold gigabytes of text, and a small table may be a single split. The ``rebalance`` hint
    deals the lines out by their size as text. Streams are left alone (their batches are
    sized by the trigger).
    """
    return lines if lines.isStreaming else lines.hint("rebalance", "path", "line_no")


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``trimmed`` (the line without surrounding white space) and ``obj`` (the
    strict JSON object as VARIANT, NULL when the trimmed line is not one). Each line
    is trimmed and parsed once, whatever filters follow."""
    trimmed = evaluate_once(spread_lines(lines), "trimmed", strip_ws(F.col("line")))
    return evaluate_once(trimmed, "obj", J.parse_object(F.col("trimmed")))


def valid_json(scanned: DataFrame) -> DataFrame:
    """Lines that hold exactly one well-formed JSON object, with the trimmed text.

    Blank lines are dropped; truncated lines, single-quoted pseudo-JSON, NaN, trailing
    text and top-level arrays, strings or numbers are dropped. Repeats stay repeated.
    """
    p = with_parsed(scanned)
    return p.where(F.col("obj").isNotNull()).select("path", "line_no", F.col("trimmed").alias("line"))


def wall_clock(scanned: DataFrame) -> DataFrame:
    """For each valid line, its top-level ``dt`` when that is a JSON string, and the
    wall-clock time it names (offset discarded). Lines are parsed once."""
    p = with_parsed(scanned).where(F.col("obj").isNotNull())
    dt_text = F.when(J.member_is_string(F.col("obj"), "dt"), J.member(F.col("obj"), "dt"))
    return p.select("path", "line_no", dt_text.alias("dt_text")).withColumn(
        "wall_ts", wall_clock_ts(F.col("dt_text"))
    )


def member_texts() -> list:
    """One text column ``_t_{name}`` per reading column: the raw member value as text.

    Extracting each member once, in its own projection, keeps the typed conversions
    (which test and cast the text several times) from re-reading the VARIANT. Where
    ``written`` is not NULL, values other than strings come from it as the line writes them.
    """
    def text(dtype: T.DataType, path: str) -> Column:
        value = J.member(F.col("obj"), path)
        if not isinstance(dtype, T.StringType):
            return value
        exact = F.col("written")[J.inner_path(path)]
        return F.when(exact.isNull() | exact.startswith('"'), value).otherwise(exact)

    return [text(dtype, path).alias(f"_t_{name}") for name, dtype, path in READING_FIELDS]


def has_unquoted_text(obj: Column) -> Column:
    """Whether a text column of the reading holds something else than a JSON string."""
    found = F.lit(False)
    for path in sorted({path for _, dtype, path in READING_FIELDS if isinstance(dtype, T.StringType)}):
        found = found | (J.member(obj, path).isNotNull() & ~J.member_is_string(obj, path))
    return found


def typed_columns() -> list:
    """The 30 typed reading columns from the ``member_texts`` columns.

    Numbers may be JSON numbers or strings holding a decimal number; anything else is
    NULL. Integer columns round fractions half to even and give NULL out of range.
    Strings take a JSON string's value, other values their JSON text. Times are
    wall-clock, offsets discarded.
    """
    out = []
    for name, dtype, _ in READING_FIELDS:
        text = F.col(f"_t_{name}")
        if isinstance(dtype, T.TimestampNTZType):
            value = wall_clock_ts(text)
        elif isinstance(dtype, T.DoubleType):
            value = J.decimal_double(text)
        elif isinstance(dtype, T.IntegerType):
            value = J.decimal_integral(text, "int")
        elif isinstance(dtype, T.LongType):
            value = J.decimal_integral(text, "bigint")
        else:
            value = text
        out.append(value.alias(name))
    return out


def _typed(df: DataFrame, keep: list[str]) -> DataFrame:
    """Project ``keep`` plus the 30 typed reading columns from a frame with ``obj``."""
    written = F.when(has_unquoted_text(F.col("obj")), J.inner_texts(F.col("trimmed")))
    texts = df.withColumn("written", written).select(*keep, *member_texts())
    typed = typed_columns()
    for i in range(0, len(typed), COLUMNS_AT_ONCE):
        texts = texts.select("*", F.inline(F.array(F.struct(*typed[i : i + COLUMNS_AT_ONCE]))))
    return texts.select(*keep, *READING_COLUMNS)


def parse_readings(scanned: DataFrame, keep_line: bool = False) -> DataFrame:
    """Each valid line flattened to ``path, line_no`` and the 30 typed reading columns.

    A bad field becomes NULL and the row stays. With ``keep_line``, the trimmed line is
    kept as ``line`` (used to break version ties).
    """
    p = with_parsed(scanned).where(F.col("obj").isNotNull())
    if keep_line:
        return _typed(p, ["path", "line_no", "trimmed"]).select(
            "path", "line_no", *READING_COLUMNS, F.col("trimmed").alias("line")
        )
    return _typed(p, ["path", "line_no"])


def classify_lines(scanned: DataFrame) -> DataFrame:
    """Every scanned line with its parse and a ``status``: ``ok``, ``blank``,
    ``invalid_json``, ``null_station`` or ``null_dt``. The statuses partition the input."""
    p = with_parsed(scanned)
    extra = [c for c in scanned.columns if c not in ("path", "line_no", "line")]
    p = _typed(p, ["path", "line_no", "line", *extra, "trimmed", "obj"])
    status = (
        F.when(F.col("trimmed") == F.lit(""), F.lit("blank"))
        .when(F.col("obj").isNull(), F.lit("invalid_json"))
        .when(F.col("station").isNull(), F.lit("null_station"))
        .when(F.col("dt").isNull(), F.lit("null_dt"))
        .otherwise(F.lit("ok"))
    )
    return p.withColumn("status", status).drop("obj")


def lines_to_load(scanned: DataFrame) -> DataFrame:
    """``classify_lines`` for a load that keeps the result at hand: each text is held once, as
    ``trimmed`` for the lines that become readings and as ``line`` for all others."""
    ok = F.col("status") == "ok"
    return classify_lines(scanned).withColumns({"line": F.when(~ok, F.col("line")), "trimmed": F.when(ok, F.col("trimmed"))})


def reject_lines(scanned: DataFrame) -> DataFrame:
    """Lines that cannot become readings, each once, with the untrimmed line and a reason:
    ``invalid_json``, ``null_station`` or ``null_dt``. Blank lines are ignored."""
    c = classify_lines(scanned)
    return c.where(~F.col("status").isin("ok", "blank")).select(
        "path", "line_no", "line", F.col("status").alias("reason")
    )


def loadable_readings(scanned: DataFrame) -> DataFrame:
    """Parsed rows with both ``station`` and ``dt``, with the trimmed line for tie-breaks
    and any extra columns carried by ``scanned`` (such as ``landed_at``)."""
    c = classify_lines(scanned)
    extra = [c_ for c_ in scanned.columns if c_ not in ("path", "line_no", "line")]
    return c.where(F.col("status") == "ok").select(
        "path", "line_no", *READING_COLUMNS, F.col("trimmed").alias("line"), *extra
    )
