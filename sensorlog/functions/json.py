"""Strict JSON objects and typed member extraction.

A line is parsed once into a Spark VARIANT. Spark's JSON parser already refuses
single quotes, NaN/Infinity, raw control characters, leading zeros and trailing
commas, but ignores text after the first complete value. Parsing the line as the only
element of an array closes that gap: any trailing text then either breaks the array or
adds a second element. Only a trailing ``]`` could close the array early, so lines
containing ``]`` are also checked as a member value of an object.
Duplicate member names are legal; the last one wins (see ``session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a station may use for a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. NaN, Infinity and hex are not numbers.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# A string, a bracket, comma or colon, white space, or a number or word.
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|\s++|[^\s{}\[\],:"]++'


def parse_object(line: Column) -> Column:
    """A VARIANT array whose only element is the JSON object in ``line``, else NULL.

    ``line`` must already be trimmed. Members are read with paths under ``$[0]``
    (see ``member``). NULL for truncated or malformed text, for top-level values that
    are not objects, and for any text after the object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    closes_at_end = (F.instr(line, "]") == 0) | F.try_parse_json(
        F.concat(F.lit('{"k":'), line, F.lit("}"))
    ).isNotNull()
    return F.when(line.startswith("{") & single & closes_at_end, wrapped)


def member(obj: Column, path: str, type_name: str = "string") -> Column:
    """Member ``path`` (dotted, e.g. ``node.millis``) of a ``parse_object`` result, cast
    to ``type_name``; NULL when missing, JSON null or not castable. As ``string``, a
    JSON string gives its value and any other value its JSON text."""
    return F.try_variant_get(obj, f"$[0].{path}", type_name)


def member_is_string(obj: Column, path: str) -> Column:
    """True when member ``path`` exists and is a JSON string."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$[0].{path}", "variant")) == F.lit("STRING")


def inner_texts(line: Column) -> Column:
    """The JSON text of every member of the objects in ``line``'s object, as the line writes it.

    A map from ``inner_path`` to text, such as ``1.50``, ``{"b":1,"a":2}`` or ``"a string"``.
    Reads the tokens of a well-formed object in order and keeps track of the depth; of repeated
    members the last one counts. Far slower than ``member``: meant for the few lines that need it.
    """
    state = "struct<depth:int,outer:string,inner:string,last:string,value:string,found:array<struct<path:string,text:string>>>"

    def step(s: Column, token: Column) -> Column:
        names = token == ":"
        enters, starts = names & (s["depth"] == 1), names & (s["depth"] == 2)
        ends = (s["depth"] == 2) & token.isin(",", "}") & s["value"].isNotNull()
        path = F.concat(s["outer"], F.lit("."), s["inner"])
        replaced = F.when(enters, F.concat(s["last"], F.lit("."))).when(ends, path)
        kept = F.filter(s["found"], lambda m: ~m["path"].startswith(replaced))
        added = F.array(F.struct(path.alias("path"), F.trim(s["value"]).alias("text")))
        return F.struct(
            (s["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)).alias("depth"),
            F.when(enters, s["last"]).otherwise(s["outer"]).alias("outer"),
            F.when(starts, s["last"]).otherwise(s["inner"]).alias("inner"),
            F.when(token.rlike(r"^\s"), s["last"]).otherwise(token).alias("last"),
            F.when(starts, F.lit("")).when(~ends, F.concat(s["value"], token)).alias("value"),
            F.when(ends, F.concat(kept, added)).when(enters, kept).otherwise(s["found"]).alias("found"),
        ).cast(state)

    none = F.lit(None).cast("string")
    start = F.struct(F.lit(0), none, none, none, none, F.array()).cast(state)
    tokens = F.regexp_extract_all(line, F.lit(JSON_TOKEN), F.lit(0))
    return F.aggregate(tokens, start, step, lambda s: F.map_from_entries(s["found"]))


def inner_path(path: str) -> str:
    """The key of ``inner_texts`` for a dotted path of two names."""
    return ".".join(f'"{name}"' for name in path.split("."))


def decimal_double(text: Column) -> Column:
    """The double value of decimal-number text; NULL for anything else or out of range."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) != F.lit(float("inf"))), value)


def decimal_integral(text: Column, type_name: str) -> Column:
    """Decimal-number text as ``int``/``bigint``: fractions round half to even, values
    outside the type's range give NULL."""
    exact = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(DECIMAL_TEXT), F.bround(exact, 0).try_cast(type_name))
