"""Replace personal data in texts by surrogates of the same kind and form.

Equal entities get equal surrogates in all documents, and different ones different
surrogates, so a text still says who is who. Surrogates depend on a secret key.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .expressions import free_name, let
from .staging import written

# Titles by the gender they tell.
MALE_TITLES = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "г-н"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа"]

TITLES = "|".join(MALE_TITLES + FEMALE_TITLES)
BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
NAME = r"\p{Lu}(?:\p{L}|['-](?=\p{L}{2}))*\p{L}"
DATE = r"\d\d[./-]\d\d[./-]\d{2,4}(?![./-]?\d)"
PHONES = [
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}",
    # National forms: an area code in brackets, ten digits in three groups, or a leading 0.
    r"\((?:\d{2,3}|0\d{1,4})\)[ .-]?\d(?:[ .-]?\d){5,8}",
    r"\d{3}[ .-]\d{3}[ .-]\d{4}",
    rf"(?!{DATE})0\d{{1,4}}[ ./-]\d(?:[ .-]?\d){{5,8}}",
]
FORMS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": rf"(?<![\w.]){BYTE}(?:\.{BYTE}){{3}}(?!\.?\w)",
    "phone": rf"(?<![\w+])(?<!\d[.-])(?:{'|'.join(PHONES)})(?![.-]?\d|\w)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{16})(?<=(?i:token|secret|password|api.?key)\s{0,2}[=:]\s{0,2}[\"']?)[A-Za-z0-9_-]{16,}",
    "person": rf"(?<!\p{{L}})(?:{TITLES})\.? {NAME}(?: (?!(?:{TITLES})\b){NAME}){{0,2}}",
}
ANY = "|".join(f"(?:{form})" for form in FORMS.values())
# What every entity contains; quicker to search for, as nearly all positions fail at once.
HINT = rf"@|\d(?:[ .()-]{{0,3}}\d){{3}}|[=:]\s{{0,2}}[\"']?[A-Za-z0-9_-]{{16}}|(?<!\p{{L}})(?=[MHSFг])(?:{TITLES})\.? \p{{Lu}}"
# Letters of generated names, and the same letters in other scripts.
CONSONANTS, VOWELS = "bdfgklmnprstvz", "aeiou"
SCRIPTS = {r"\p{IsCyrillic}": "бдфгклмнпрствзаеиоу", r"\p{IsGreek}": "βδφγκλμνπρστθζαειου"}


def luhn_sum(digits: Column) -> Column:
    """Checksum of card digits, 0 modulo 10 for a valid number."""
    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(c == "", 0).otherwise(weighed(c, i)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def split_entities(text: Column) -> Column:
    """Cut a text into segments (``kind``, ``text``) that give it back when joined.

    The kind is NULL for plain text. Names are single words, ``given_m``, ``given_f`` or
    ``family``, so a person is the same with and without the given name. A name that
    stands after a title is found in the rest of the text as well.
    """
    def segment(kind: Column | str | None, value: Column) -> Column:
        kind = F.lit(kind) if not isinstance(kind, Column) else kind
        return F.struct(kind.cast("string").alias("kind"), value.alias("text"))

    def name_parts(entity: Column) -> Column:
        words = F.split(entity, " ")
        given = F.when(F.regexp_replace(words[0], r"\.$", "").isin(FEMALE_TITLES), "given_f").otherwise("given_m")
        kinds = lambda i: F.when(i == F.size(words) - 1, "family").otherwise(given)
        rest = F.transform(F.slice(words, 2, 3), lambda w, i: F.array(segment(None, F.lit(" ")), segment(kinds(i + 1), w)))
        return F.concat(F.array(segment(None, words[0])), F.flatten(rest))

    def parts(entity: Column) -> Column:
        whole = lambda kind: F.array(segment(kind, entity))
        is_kind = lambda kind: entity.rlike(f"^(?:{FORMS[kind]})$")
        card = F.when(luhn_sum(F.regexp_replace(entity, r"\D", "")) % 10 == 0, "card")
        found = F.when(entity.contains("@"), whole("email")).when(is_kind("person"), name_parts(entity))
        found = found.when(is_kind("address"), whole("address")).when(is_kind("phone"), whole("phone"))
        return found.when(is_kind("card"), whole(card)).otherwise(whole("secret"))

    def with_mentions(segments: Column, names: Column) -> Column:
        words = F.transform(names, lambda n: n["text"])
        # In falling order, a name comes before those that it starts with.
        words = F.sort_array(F.array_distinct(F.concat(words, F.transform(words, F.upper))), asc=False)
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])("), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))

        def mention(word: Column) -> Column:
            return segment(F.filter(names, lambda n: F.lower(n["text"]) == F.lower(word))[0]["kind"], word)

        def cut(s: Column) -> Column:
            rest = F.transform(F.split(s["text"], pattern), lambda p: segment(None, p))
            found = F.transform(F.regexp_extract_all(s["text"], pattern, 1), mention)
            both = F.zip_with(rest, found, lambda p, m: F.when(m.isNull(), F.array(p)).otherwise(F.array(p, m)))
            return F.when(s["kind"].isNull(), F.flatten(both)).otherwise(F.array(s))

        return F.when(F.size(names) == 0, segments).otherwise(F.flatten(F.transform(segments, cut)))

    plain = F.transform(F.split(text, ANY), lambda p: F.array(segment(None, p)))
    entities = F.transform(F.regexp_extract_all(text, F.lit(f"({ANY})"), 1), parts)
    both = F.zip_with(plain, entities, lambda p, e: F.concat(p, F.coalesce(e, F.array().cast("array<struct<kind:string,text:string>>"))))
    is_name = lambda s: F.coalesce(s["kind"].isin("given_m", "given_f", "family"), F.lit(False))
    return let(F.flatten(both), lambda found: let(F.filter(found, is_name), lambda names: with_mentions(found, names)))


def surrogate(kind: Column, entity: Column, key: str, attempt: Column) -> Column:
    """The ``attempt``-th keyed replacement of an entity, of its kind, form, script and gender."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, same_entity(kind, entity), attempt.cast("string")), 256)
    return F.when(kind.isNull(), entity).otherwise(let(seed, lambda s: drawn_surrogate(kind, entity, s, attempt)))


def drawn_surrogate(kind: Column, entity: Column, seed: Column, attempt: Column) -> Column:
    """The surrogate whose characters are drawn by hashing ``seed`` with their places."""
    def pick(choices: str, i: Column) -> Column:
        return F.substring(F.lit(choices), F.pmod(F.xxhash64(seed, i), F.lit(len(choices))).cast("int") + 1, 1)

    def characters(value: Column, kept: int = 0, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
        def other(c: Column, i: Column) -> Column:
            new = F.when(c.rlike(r"^\d$"), pick("0123456789", i)).when(c.rlike(r"^\p{Lu}$"), F.upper(pick(letters, i)))
            return F.when(i < kept, c).otherwise(new.when(c.rlike(r"^\p{L}$"), pick(letters, i)).otherwise(c))

        return F.array_join(F.transform(F.split(value, ""), other), "")

    more = F.when(attempt > 0, attempt.cast("string")).otherwise("")
    domain = F.concat(F.lit("@mail"), pick("123456789", F.lit(-1)), F.lit(".example."), F.element_at(F.array(F.lit("com"), F.lit("net"), F.lit("org")), F.pmod(F.xxhash64(seed, F.lit(-2)), F.lit(3)).cast("int") + 1))
    email = F.concat(characters(F.substring_index(entity, "@", 1)), more, domain)
    octet = lambda i: F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(256)).cast("string")
    address = F.concat_ws(".", *[octet(i) for i in range(4)])
    # The country code or leading 0 and the card's issuer digit stay.
    code = F.regexp_extract(entity, r"^\+\d{1,3}?(?=[ .(-]|\d{7,})|^\(?0", 0)
    phone = F.concat(code, characters(F.substr(entity, F.char_length(code) + 1)))
    body = characters(F.substr(entity, F.lit(1), F.char_length(entity) - 1), 1)
    check = F.pmod(-luhn_sum(F.concat(F.regexp_replace(body, r"\D", ""), F.lit("0"))), F.lit(10))
    card = F.concat(body, check.cast("string"))
    secret = F.when(entity.rlike("^[0-9a-f]+$"), characters(entity, letters="abcdef")).otherwise(characters(entity))

    syllables = F.transform(F.sequence(F.lit(1), F.lit(3) + F.least(attempt, F.lit(9))), lambda i: F.concat(pick(CONSONANTS, i), pick(VOWELS, -i - 2)))
    end = F.when(kind == "given_f", "a").when(kind == "given_m", pick("nrst", F.lit(0))).otherwise("")
    name = F.concat(F.array_join(syllables, ""), end)
    for script, letters in SCRIPTS.items():
        name = F.when(entity.rlike(f"^{script}"), F.translate(name, CONSONANTS + VOWELS, letters)).otherwise(name)
    name = F.when((F.upper(entity) == entity) & (F.char_length(entity) > 1), F.upper(name)).otherwise(F.initcap(name))
    forms = {"email": email, "address": address, "phone": phone, "card": card, "secret": secret}
    return F.coalesce(*[F.when(kind == k, form) for k, form in forms.items()], name)


def same_entity(kind: Column, entity: Column) -> Column:
    """One spelling for each entity: case does not tell mail addresses and names apart."""
    return F.when(kind.isin("email", "given_m", "given_f", "family"), F.lower(entity)).otherwise(entity)


def settle_collisions(entities: DataFrame, key: str) -> DataFrame:
    """Entities (``kind``, ``entity``) whose first surrogate is taken, with the ``attempt`` to use.

    A surrogate is taken if another entity has it, or if the texts hold it as an entity of
    their own. Of those that draw the same one, the entity with the fewest attempts keeps it.
    """
    tried = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("entity").alias("drawn"), F.lit(True).alias("real"))
    while True:
        drawn = surrogate(F.col("kind"), F.col("entity"), key, F.col("attempt"))
        drawn = written(tried.withColumn("drawn", same_entity(F.col("kind"), drawn)), "surrogates")
        # Only a surrogate drawn twice or found in the texts needs a decision.
        twice = drawn.groupBy("kind", "drawn").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("attempt", "entity")).alias("first"))
        held = twice.join(real, ["kind", "drawn"], "left").where("n > 1 OR real")
        held = written(held.select("kind", "drawn", F.when(F.col("real"), None).otherwise(F.col("first.entity")).alias("keeper")), "taken")
        if held.isEmpty():
            return drawn.where("attempt > 0").select("kind", "entity", "attempt")
        lost = held["keeper"].isNull() | (held["keeper"] != drawn["entity"])
        again = F.when(held["drawn"].isNotNull() & lost, 1).otherwise(0)
        tried = drawn.join(held, (drawn["kind"] == held["kind"]) & (drawn["drawn"] == held["drawn"]), "left").select(
            drawn["kind"], drawn["entity"], (drawn["attempt"] + again).alias("attempt")
        )


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Documents with the personal data in ``text`` replaced; all columns stay as they are.

    Mail and IP addresses, phone and valid card numbers, secrets and names after a title
    are replaced, and these names wherever else the text has them. Nothing else in a text changes. NULL and empty texts stay.
    """
    segments = split_entities(F.col("text"))
    entity = F.struct(F.col("s.kind").alias("kind"), same_entity(F.col("s.kind"), F.col("s.text")).alias("entity"))
    has_any = F.when(F.col("text").rlike(HINT), F.col("text").rlike(ANY)).otherwise(False)
    held = docs.where(has_any).select(F.xxhash64("text").alias("hash"), F.explode(segments).alias("s")).where("s.kind IS NOT NULL")
    held = written(held.select("hash", entity.alias("e")).select("hash", "e.*").distinct(), "entities")
    moved = settle_collisions(held.select("kind", "entity").distinct(), key)
    by_text = held.join(moved, ["kind", "entity"]).groupBy("hash").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "entity"), "attempt"))).alias("attempts")
    )
    hashed, tries = free_name(docs, "hash"), free_name(docs, "attempts")
    attempts = written(by_text, "attempts").toDF(hashed, tries)

    def replaced(s: Column) -> Column:
        attempt = F.coalesce(F.col(tries)[F.concat_ws(":", s["kind"], same_entity(s["kind"], s["text"]))], F.lit(0))
        return surrogate(s["kind"], s["text"], key, attempt)

    text = F.when(has_any, F.array_join(F.transform(segments, replaced), "")).otherwise(F.col("text"))
    joined = docs.withColumn(hashed, F.xxhash64("text")).join(attempts, hashed, "left")
    return joined.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])


def secret_key() -> str:
    """The key in SURROGATE_KEY, for surrogates that stay the same from run to run.

    Without it each run draws its own key, so nobody can recompute its surrogates.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    return replace_entities(read_table(spark, tables_dir, "documents"), secret_key())
