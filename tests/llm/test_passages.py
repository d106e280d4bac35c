"""Removal of passages that stand earlier, against a plain version over small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from sensorlog.llm import passages
from sensorlog.llm.compressed_index import CompressedIndex

SPACE = "\t\n\x0b\x0c\r "


def plain_version(texts, width):
    """``texts`` are (id, text) in order; returns id, number of words, removed words, kept text."""
    seen, out = set(), []
    for i, text in texts:
        words = re.findall(f"[^{SPACE}]+", text)
        gone = set()
        for a in range(len(words) - width + 1):
            window = tuple(words[a:a + width])
            if window in seen:
                gone.update(range(a, a + width))
            seen.add(window)
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    some = lambda n, kinds=400: [f"w{rng.randrange(kinds)}ü" for _ in range(n)]
    common, long = some(30), some(90)
    texts = [some(rng.randint(0, 30)) + common[rng.randint(0, 4):] + some(rng.randint(0, 30)) for _ in range(60)]
    texts += [some(5) + long[i:i + 40] + some(9) + long[:25] for i in range(0, 50, 7)]
    texts += [["la"] * 300, ["la"] * 50 + some(3), ["a", "b"] * 60, some(8, 3) * 20, some(200, 2), common, common]
    return [rng.choice(SPACE).join(t) for t in texts] + [None, "", " \n", " no break " * 30]


def test_matching_statistics_equal_brute_force():
    rng = np.random.default_rng(1)
    for limit in (1, 3, 7):
        text = np.concatenate([np.append(rng.integers(1, 4, n), 0) for n in rng.integers(0, 40, 12)])
        shown = "".join(map(chr, text + 65))
        length, number = CompressedIndex(text, limit).matching_statistics(limit)
        for end in range(len(text)):
            best = 0
            while best < min(limit, end + 1) and "A" not in shown[end - best:end + 1]:
                found = shown[end - best:end + 1]
                if sum(shown.startswith(found, i) for i in range(len(shown))) < 2:
                    break
                best += 1
            assert length[end] == best and (number[end] >= 0) == (best == limit)
        by_number = {}
        for end in np.flatnonzero(number >= 0):
            by_number.setdefault(number[end], set()).add(shown[end - limit + 1:end + 1])
        assert all(len(s) == 1 for s in by_number.values()) and len(set.union(set(), *by_number.values())) == len(by_number)


@pytest.mark.parametrize("shard_words", [passages.SHARD_WORDS, 300])
@pytest.mark.parametrize("width", [20, 12, 4])
def test_removed_words_equal_plain_version(spark, monkeypatch, shard_words, width):
    monkeypatch.setattr(passages, "SHARD_WORDS", shard_words)
    texts = list(enumerate(made_up_texts(width)))
    docs = spark.createDataFrame([(i, t, "clash", "x") for i, t in texts], "doc_id long, text string, kept string, key string")
    got = passages.remove_earlier_passages(docs.repartition(5), width).collect()
    expected = plain_version([(i, t or "") for i, t in texts], width)
    assert sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r.kept) for r in got) == expected


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    words = " ".join(f"x{i}" for i in range(40))
    docs = spark.createDataFrame([(2, words), (2, words), (None, words), (3, words + " end")], "doc_id long, text string")
    got = {(r.doc_id, r.n_words, r.kept) for r in passages.remove_earlier_passages(docs).collect()}
    assert got == {(None, 40, words), (2, 40, ""), (3, 41, "end")}
    docs = docs.where("doc_id = 2")
    assert [r.kept for r in passages.remove_earlier_passages(docs).collect()] == [words, words]
    assert passages.remove_earlier_passages(docs.limit(0)).count() == 0


def test_documents_lose_what_stands_earlier(spark, odd):
    got = sorted(tuple(r) for r in passages.report_earlier_passages(spark, odd).collect())
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    assert got == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_version(texts, 20)]
