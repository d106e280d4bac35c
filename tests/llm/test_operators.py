"""The text operators against brute force over small made-up rows, odd ones included."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.accumulators import AccumulatorParam

from sensorlog.llm import (
    bwt, components, decontamination, fm_index, quality, repeats, segmentation, sharding, simhash, surrogates, token_counts,
    url_filters, warc,
)
from sensorlog.session import configure, scratch_path

WORDS = ["the", "of", "Sun", "über", "a1", "rain.", "wind", "Ärger"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long"


def made_up_texts(seed, count=40):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) + "\n" * rng.randint(0, 2) for _ in range(count)]
    return [*texts, texts[0], texts[0], texts[1] + " more", None, "", "  \n", "ab " * 500]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", None, 7) for i, t in enumerate(made_up_texts(1))]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def empty_like(spark, docs):
    return spark.createDataFrame([], docs.schema)


def test_components_join_chains_and_ignore_loops(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = dict(components.connected_components(spark.createDataFrame(chain, "src long, dst long")).collect())
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_simhash_groups_equal_brute_force(spark, docs, texts):
    def print_of(text):
        words = [w.decode() for w in text.encode().lower().split()]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    prints = {i: print_of(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty_like(spark, docs)).count() == 0


def test_texts_stay_in_place_while_few_are_dropped(spark):
    rng = random.Random(5)
    texts = [" ".join(str(rng.random()) for _ in range(20)) for _ in range(4000)]
    docs = spark.createDataFrame([*enumerate([*texts, *texts[:5]]), (None, "no id"), (None, "none either")], "doc_id long, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4096")  # less than the ids of all documents take
    try:
        kept = simhash.keep_one_of_each(docs)
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        ids = [r.doc_id for r in kept.collect()]
    finally:
        spark.conf.set(limit, before)
    assert sorted(i for i in ids if i is not None) == list(range(4000)) and ids.count(None) == 2


def test_tiles_find_pairs_with_the_top_bit(spark):
    near = spark.createDataFrame([(-1,), (0x7FFFFFFFFFFFFFFF,), (0,)], "fingerprint long")
    links = simhash.link_fingerprints(near).collect()
    assert [set(r) for r in links] == [{-1, 0x7FFFFFFFFFFFFFFF}]


def test_shards_have_gapless_slots_and_move_little(spark):
    rows = spark.range(3000).selectExpr("id % 2900 AS key").unionAll(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    dealt = rows.select("key", sharding.rendezvous_shard(rows.key, [1, 1, 2]).alias("shard"), sharding.rendezvous_shard(rows.key, [1, 1, 2, 1]).alias("grown"))
    got = sharding.number_slots(dealt, "shard", rows_per_block=100).collect()
    for shard in range(3):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert all(r.grown in (r.shard, 3) for r in got) and len(got) == 3001
    assert 0.42 < sum(r.shard == 2 for r in got) / 3001 < 0.58


def test_merged_transforms_find_repeats():
    rng = random.Random(3)
    for _ in range(40):
        width = rng.choice([2, 4, 6])
        strings = [bytes(rng.choices(b"ab", k=rng.randint(width, 40))) for _ in range(rng.randint(1, 12))]
        copies = [rng.choice([1, 1, 2]) for _ in strings]
        times = Counter()
        for s, n in zip(strings, copies):
            times.update({w: k * n for w, k in Counter(s[i:i + width] for i in range(len(s) - width + 1)).items()})
        expected = [[i for i in range(len(s) - width + 1) if times[s[i:i + width]] > 1] for s in strings]
        assert [[i for a, b in r for i in range(a, b)] for r in bwt.repeated_windows(strings, copies, width)] == expected


def test_repeats_equal_brute_force(spark, docs, texts):
    times = Counter(t.encode()[i:i + 200] for t in texts.values() for i in range(len(t.encode()) - 199))
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    for i, text in texts.items():
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if times[data[k:k + 200]] > 1:
                covered[k:k + 200] = True
        assert got[i] == np.frombuffer(data, np.uint8)[~covered].tobytes()
    assert repeats.remove_repeats(empty_like(spark, docs)).count() == 0


def test_surroundings_of_a_common_line_are_searched_in_bounded_groups(spark, monkeypatch):
    # Made-up texts around a line and a passage that all of them hold, one of a single letter, and two real repeats.
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    line, passage, shared = noise(53), noise(190), noise(230)
    texts = [noise(220) + line + noise(220) + passage + noise(220) for _ in range(300)]
    texts[7], texts[8] = texts[7] + shared, shared + texts[8]
    texts[9] = texts[9][:100] + texts[10][150:420] + texts[9][100:]
    texts.append("z" * 3000)
    sizes, merge = spark.sparkContext.accumulator([], Longest()), repeats.repeated_windows

    def watched(strings, copies, width):
        sizes.add([sum(map(len, strings))])
        return merge(strings, copies, width)

    monkeypatch.setattr(repeats, "repeated_windows", watched)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 1 << 13)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs).collect()}
    assert got == without_repeats(dict(enumerate(texts)))
    assert 0 < max(sizes.value) < 8 * repeats.GROUP_BYTES


def test_a_line_said_over_and_over_is_filed_once(spark, monkeypatch):
    # Made-up texts that go on with one short line, each for another while.
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    texts = [noise(100) + "So it is. " * rng.randint(100, 200) + noise(100) for _ in range(60)]
    strings = spark.createDataFrame([(1, i, 1, bytearray(t.encode())) for i, t in enumerate(texts)], "key long, body long, copies long, bytes binary")
    for gram in (198, 200):
        assert repeats.cut_again(strings, 200, gram).count() < 250 * len(texts)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 1 << 13)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs).collect()}
    assert got == without_repeats(dict(enumerate(texts)))


class Longest(AccumulatorParam):
    """Gathers the largest number of each task."""

    def zero(self, value):
        return []

    def addInPlace(self, one, other):
        return [max(one + other)] if one + other else []


def without_repeats(texts, width=200):
    times = Counter(t[i:i + width] for t in texts.values() for i in range(len(t) - width + 1))
    kept = {}
    for i, t in texts.items():
        covered = {k + j for k in range(len(t) - width + 1) if times[t[k:k + width]] > 1 for j in range(width)}
        kept[i] = "".join(c for k, c in enumerate(t) if k not in covered)
    return kept


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(1)
    for size, symbols in [(1, 1), (60, 1), (500, 3)]:
        text = rng.integers(0, symbols + 1, size)
        index = fm_index.FMIndex(text, symbols)
        phrases = rng.integers(1, symbols + 1, (20, 2))
        for phrase, low, high in zip(phrases, *index.count(phrases)):
            expected = [i for i in range(size - 1) if (text[i:i + 2] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


def test_benchmark_passages_are_found_and_removed(spark):
    item = "One two three, four five six seven eight nine ten eleven!"
    bench = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "--")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Before. {item.upper()} After"), (2, "a short item here"), (3, None), (4, "one two three four five six seven eight nine"), (5, ""),
    ], "doc_id long, text string")
    got = {r.doc_id: r.leaks for r in decontamination.find_passages(docs, bench).collect()}
    assert [(s.start, s.end) for s in got[1].spans] == [(1, 12)] and got[1]["items"] == ["1"]
    assert [(s.start, s.end) for s in got[2].spans] == [(1, 3)] and got[2]["items"] == ["2"]
    assert not got[3].spans and not got[4].spans and got[4].n_words == 9
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(docs, bench).collect()}
    assert cut == {1: "Before. ! After", 2: "a  here", 3: None, 4: "one two three four five six seven eight nine", 5: ""}


def test_texts_reach_python_once_and_in_small_batches(spark):
    bench = spark.createDataFrame([(1, "word " * 12)], "item_id long, text string")
    long = configure(spark).range(0, 4000, 1, 1).selectExpr("id doc_id", "repeat('x', 10000) text")
    plan = decontamination.remove_passages(long, bench)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r.size for r in long.mapInArrow(sizes, "size long").collect()) < 12 << 20


def test_token_totals_follow_changes(spark, docs, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS)
    encode = token_counts.load_encoding(ranks).encode_ordinary
    store = token_counts.TokenStore(spark, scratch_path(spark, "tokens"))
    for _ in range(2):
        store.commit("first", added=token_counts.count_tokens(docs, ranks))
    revised = docs.where("doc_id = 5").selectExpr("doc_id", "'new text' AS text", "lang", "source")
    for _ in range(2):
        store.commit("second", added=token_counts.count_tokens(revised, ranks), removed=docs.where("doc_id IN (4, 5)"))
    expected = sum(len(encode(t)) for i, t in texts.items() if i not in (4, 5)) + len(encode("new text"))
    totals = store.totals().collect()
    assert sum(r.tokens for r in totals) == expected and sum(r.documents for r in totals) == len(texts) - 1


def test_token_totals_hold_every_copy(spark, tmp_path):
    # Made-up documents: two sources hold the same text.
    rows = [(1, "same text", "en", "a"), (2, "same text", "en", "b"), (3, "same text", "en", "b"), (4, "another", "en", "b"), (5, None, None, "b")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS)
    same, another = (len(token_counts.load_encoding(ranks).encode_ordinary(t)) for t in ("same text", "another"))
    got = {(r.source, r.lang): (r.documents, r.tokens, r.distinct_documents, r.distinct_tokens) for r in token_counts.total_tokens(spark, str(tmp_path)).collect()}
    assert got == {("a", "en"): (1, same, 1, same), ("b", "en"): (3, 2 * same + another, 1, another), ("b", None): (1, 0, 1, 0)}


def test_surrogates_keep_form_and_identity(spark):
    # Made-up personal data.
    docs = spark.createDataFrame([
        (1, "Ask Frau Anna Schmidt or Herr Schmidt: +1 (017) 555-7713, x.y@mail7.example.com, 97.51.17.173."),
        (2, "X.y@mail7.example.com paid with 4417744280351547 and 4845168114407329"), (3, None), (4, ""), (5, "Plain 3.14 of 2024-01-02"),
    ], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    form = r"Ask Frau (\w+) (\w+) or Herr (\w+): (\+1 \(\d{3}\) \d{3}-\d{4}), (\w\.\w@[\w.]+), (\d+\.\d+\.\d+\.\d+)\."
    given, family, other, phone, mail, address = re.fullmatch(form, got[1]).groups()
    assert family == other != "Schmidt" and given.endswith("a") and phone != "+1 (017) 555-7713" and address != "97.51.17.173"
    assert got[2].lower().startswith(mail) and mail != "x.y@mail7.example.com"
    assert (got[3], got[4], got[5]) == (None, "", "Plain 3.14 of 2024-01-02")
    valid = [c for c in ("4417744280351547", "4845168114407329") if sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(c))) % 10 == 0]
    assert all((c in got[2]) != (c in valid) for c in ("4417744280351547", "4845168114407329"))


def test_later_mentions_and_national_phones_are_replaced(spark):
    # Made-up personal data.
    plain = "On 01.02.2024, 2024-01-02 and (2019) 123-145 the Smithy sold 3.14 of 120 000 at 10.25.2023."
    docs = spark.createDataFrame([
        (1, "Mr John Smith called. Smith's car, said John, is SMITH-built by Smithers."),
        (2, "Call (212) 555-0100, 212-555-0101 or 030 1234567."), (3, plain), (4, "Smith alone"),
    ], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").collect()}
    given, family, again, john, upper = re.fullmatch(r"Mr (\w+) (\w+) called\. (\w+)'s car, said (\w+), is (\w+)-built by Smithers\.", got[1]).groups()
    assert family == again != "Smith" and upper == family.upper() and given == john != "John"
    phones = re.fullmatch(r"Call (\(\d{3}\) \d{3}-\d{4}), (\d{3}-\d{3}-\d{4}) or (0\d\d \d{7})\.", got[2]).groups()
    assert not {"(212) 555-0100", "212-555-0101", "030 1234567"} & set(phones)
    assert (got[3], got[4]) == (plain, "Smith alone")


def test_surrogates_are_distinct(spark):
    # Made-up two-letter mail names, of which many draw the same surrogate at first.
    names = [f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    docs = spark.createDataFrame([(i, f"{n}@x.example.com") for i, n in enumerate(names)], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_entities(docs, "key").collect()]
    assert len(set(got)) == len(names)


def test_url_decisions_reach_aliases(spark):
    urls = [
        "https://a.example.net/en/1", "http://B.net/x?q#f", "https://org/fr/", None, "no address", "https://x.example.com/de/1",
        "https://y.example.edu/1", "https://z.example.edu/2", "https://notnet/", "https://net",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = [(urls[6], urls[5]), (urls[7], urls[5]), (urls[7], urls[0])]
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, spark.createDataFrame(links[:1], "src string, dst string")).collect()}
    assert got == {
        0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("org/fr/", "allow"), 3: (None, "allow"), 4: (None, "allow"),
        5: ("example.com/de/", "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"),
    }
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, spark.createDataFrame(links, "src string, dst string")).collect()}
    assert (got[5], got[6], got[7]) == ("block", "allow", "allow")
    html = '<head><link href="https://real.example.org/a" rel="canonical"></head>'
    edges = url_filters.alias_edges(spark.createDataFrame([("http://x.org/b#top", html)], "url string, html string")).collect()
    assert {r.dst for r in edges} == {"https://x.org/b", "https://real.example.org/a"}


def test_quality_counts_equal_brute_force(docs, texts):
    word = re.compile("[^\x20\x09-\x0D]+")
    for r in quality.judge_quality(docs).collect():
        words, q = word.findall(texts[r.doc_id]), r.quality
        times = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {k for i in range(len(words) - 7) if times[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in texts[r.doc_id].split("\n") if word.search(x)]
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words)) and (not q.kept or not q.base_failed)
        assert r.n_words == 7


def test_outliers_are_rejected_and_peers_kept(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["rain", "wind", "cloud", "storm"], k=60)) + str(i), "en", "s") for i in range(60)]
    rows.append((99, "### %%% ".join(rng.choices(["rain", "wind", "cloud"], k=60)), "en", "s"))
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.where("NOT quality.kept").collect()] == [99]


def test_outliers_of_small_sources_are_rejected(spark):
    # Made-up documents: a common source, and rare sources and languages with one document each.
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choices(["rain", "wind", "cloud", "storm"], k=60))
    junk = lambda: "### %%% ".join(rng.choices(["rain", "wind", "cloud"], k=60))
    rows = [(i, plain() + str(i), "en", "s") for i in range(60)]
    rows += [(100, plain(), "en", "rare"), (101, junk(), "en", "rarer"), (102, plain(), "fr", "s"), (103, junk(), None, None)]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("NOT quality.kept").collect()} == {101, 103}


def test_archives_round_trip_with_record_starts_in_payloads(spark):
    # Payloads that hold whole made-up records.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["a" + fake + fake + "é", None, "", "zz\r\n\r\n", fake, "a" + fake + fake + "é", "x" * 5000]
    pages = spark.createDataFrame([(i, f"https://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = scratch_path(spark, "archive")
    warc.write_warc(pages.coalesce(2), path)
    got = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data, r = (h or "").encode(), got[f"urn:page:{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.refers_to == {2: "urn:page:1", 5: "urn:page:0"}.get(i)


def test_segmentations_are_distinct_and_decode(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL)
    decode = sentencepiece.SentencePieceProcessor(model_file=model).decode
    seen = {}
    for r in segmentation.decode_pieces(segmentation.sample_pieces(docs, model, count=3), model).collect():
        assert decode(list(r.pieces)) == r.decoded == texts[r.doc_id]
        assert tuple(r.pieces) not in seen.setdefault(r.doc_id, set()) and r.log_inclusion <= 0
        seen[r.doc_id].add(tuple(r.pieces))
    assert set(seen) == set(texts)


def test_segmented_documents_hold_pieces_that_decode(spark, tmp_path):
    # Made-up texts with spaces at the ends and characters that have no piece.
    texts = {1: " a river  bank ", 2: "\u2603 snow\n\U0001F9FF", 3: None, 4: "", 5: "\u2581 x"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL)
    decode = sentencepiece.SentencePieceProcessor(model_file=model).decode
    rows = segmentation.segment_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        assert r.n_pieces == len(r.pieces) and r.round_trip == (decode(list(r.pieces)) == (texts[r.doc_id] or "")), r
        assert r.round_trip or r.doc_id == 5  # the sign for a space decodes to a space


def test_new_stretches_do_not_copy_known_ones():
    vocabulary = segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    known, moves = segmentation.Stretches(), 0
    for i in range(200):
        edges = known.start
        known.add(vocabulary, [f"rain{i}"])
        moves += not np.shares_memory(edges, known.start)
    assert moves < 15


def test_edges_stand_in_the_order_of_the_text():
    vocabulary = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    lattice = segmentation.Lattice(vocabulary, ["wind rain wind", "sun"])
    wind, rain, again, sun = lattice.starts
    assert wind == again < rain < sun
    used = lattice.reach[:vocabulary.known.edges]
    assert (used > 0).all() and (used[lattice.first[1:vocabulary.known.nodes + 1] - 1] == 2.0).all()


def test_stretches_share_the_nodes_of_equal_endings():
    vocabulary = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    segmentation.Lattice(vocabulary, ["raining training straining"])
    assert vocabulary.known.nodes == len("straining") + 3  # and a space before each word


def test_long_stretches_keep_exact_probabilities():
    # Made-up texts without spaces: sums over their segmentations are too small for a float.
    vocabulary = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    weights = dict(zip(vocabulary.piece.tolist(), vocabulary.weight.tolist()))
    lattice = segmentation.Lattice(vocabulary, ["qzxjkv" * 400, "rain" * 300 + "qzxjkv" * 100, "rain" * 300])
    for drawn, _ in segmentation.sample_segmentations(lattice, np.arange(3, dtype=np.uint64), 2):
        for text in range(3):
            edges = drawn.edges[drawn.ends[text]:drawn.ends[text + 1]]
            chance = math.fsum(np.log(lattice.chance[edges]))
            assert np.isfinite(chance) and abs(chance - drawn.log[text]) < 1e-6
            weight = math.fsum(math.log(weights[p]) for p in lattice.piece[edges].tolist())
            assert abs(weight - log_sums(lattice, int(lattice.starts[text]), weights) - chance) < 1e-6


def log_sums(lattice, start, weights):
    """Logarithm of the sum over all segmentations from node ``start`` to the end, one node at a time."""
    order, seen = [start], {start}
    for node in order:
        for target in lattice.target[lattice.first[node]:lattice.first[node + 1]].tolist():
            if target >= 0 and target not in seen:
                seen.add(target)
                order.append(target)
    sums = {-1: 0.0}
    for node in sorted(order, reverse=True):  # nodes nearer to the end come later
        edges = range(lattice.first[node], lattice.first[node + 1])
        logs = [math.log(weights[int(lattice.piece[e])]) + sums[int(lattice.target[e])] for e in edges]
        sums[node] = max(logs) + math.log(math.fsum(math.exp(x - max(logs)) for x in logs))
    return sums[start]


def test_samples_follow_the_probabilities_without_replacement():
    vocabulary = segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    lattice, first, second, chance = segmentation.Lattice(vocabulary, ["the"] * 4000), Counter(), Counter(), {}
    for place, (drawn, _) in enumerate(segmentation.sample_segmentations(lattice, np.arange(4000, dtype=np.uint64), 2)):
        for text, log in enumerate(drawn.log):
            pieces = tuple(lattice.piece[drawn.edges[drawn.ends[text]:drawn.ends[text + 1]]].tolist())
            chance[pieces] = math.exp(log)
            (second if place else first)[pieces] += 1
    for path, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert abs(first[path] / 4000 - p) < 0.04 and abs(second[path] / 4000 - after) < 0.04


def test_documents_checksums(spark, small):
    for r in sharding.shard_documents(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id").collect():
        assert (r.size, r.text_crc32) == (len(r.text.encode()) + 1, zlib.crc32(r.text.encode()))


def test_segmentations_do_not_depend_on_the_other_texts():
    vocabulary = segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    texts = ["", "a river bank", "\u2603 snow", "a river bank", "of the", "x"]
    seeds = np.array([1, 2, 3, 4, 5, 6], np.uint64)

    def sampled(rows):
        lattice = segmentation.Lattice(vocabulary, [texts[r] for r in rows])
        found = [set() for _ in rows]
        for drawn, _ in segmentation.sample_segmentations(lattice, seeds[rows], 5):
            for text in drawn.texts:
                found[text].add(tuple(lattice.piece[drawn.edges[drawn.ends[text]:drawn.ends[text + 1]]].tolist()))
        return found

    together = sampled(list(range(6)))
    assert [sampled([r])[0] for r in range(6)] == together
    assert [len(f) for f in together] == [1, 5, 5, 5, 5, 2]


def test_links_in_pages_carry_decisions(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://a.org/x/1", link.format("https://shop.net/")), (2, "http://a.org/x/2", link.format("/en/two")),
        (3, "http://a.org/x/3", link.format("three.html")), (4, "http://a.org", link.format("//b.com/de/")),
        (5, "http://c.org/5", link.format("")), (6, "http://a.org/en/two", None), (-7, None, "x"),
    ], "page_id long, url string, html string")
    rules = [("net", "/", "block"), ("a.org", "/en/", "block"), ("a.org", "/x/three", "block"), ("b.com", "/de/", "block")]
    got = url_filters.judge_urls(pages, url_filters.alias_edges(pages), rules).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "block", -7: "allow"}


def test_archives_read_alike_however_files_are_split(spark, monkeypatch):
    inner = "x WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nmore "  # made up to look like records
    pages = spark.createDataFrame([(i - 3, "u", inner * (i % 3) + str(i)) for i in range(200)], "page_id long, url string, html string")
    path = scratch_path(spark, "warc")
    warc.write_warc(pages, path)
    reachable = warc.reachable_offsets

    def between_scans(links):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        return reachable(links)

    monkeypatch.setattr(warc, "reachable_offsets", between_scans)
    try:
        got = {r.record_id: r.payload_digest for r in warc.read_warc(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    assert got == {f"urn:page:{r.page_id}": digest(r.html) for r in pages.collect()}
