"""Fill-in-the-middle texts against a plain version over small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from sensorlog.llm import infill


@pytest.mark.parametrize("offsets", [
    [0], [0, 5, 70_000, 70_001], list(range(200_000)), sorted({*random.Random(1).choices(range(180_000), k=60_000)}),
    [*range(0, 60_000, 2), *range(65_530, 65_540), 10**9],
])
def test_boundary_set_selects_every_member(offsets):
    found = infill.BoundarySet(np.array(offsets))
    assert len(found) == len(offsets)
    ranks = range(len(offsets)) if len(offsets) < 100 else [0, len(offsets) - 1, *random.Random(2).choices(range(len(offsets)), k=3000)]
    assert all(found.select(r) == offsets[r] for r in ranks)


def test_containers_take_the_smallest_form():
    kinds = [type(infill.BoundarySet.pack(np.array(o))) for o in ([3, 9], range(0, 65_536, 2), range(40_000))]
    assert kinds == [infill.ArrayContainer, infill.BitmapContainer, infill.RunContainer]


def plain_version(doc_id, text):
    h = [int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_plain_version_and_are_restored(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "ü", "\n", "雨", "<", "S>", "P", ">", " "], k=rng.randint(1, 60))) for _ in range(200)]
    texts += [None, "", "\n", "\n\n\n", "one line", "has <M> inside\nand more", "x\n" * 100_000, "long " * 200_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(5, texts[5], None, None), (None, "no id\nat all", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    out = infill.rearrange_texts(docs)
    got = out.select("*", infill.restored_text(out.output, out.form).alias("restored")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in got), key=key) == sorted(((i, *plain_version(i, t or ""), t or "") for i, t, _, _ in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.rearrange_texts(docs.limit(0)).count() == 0


def test_rates_and_marks(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb' AS text")
    forms = [r.form for r in infill.rearrange_texts(docs, rate=40, suffix_first=25).collect()]
    assert 0.35 < 1 - forms.count("plain") / 2000 < 0.45 and 0.2 < forms.count("spm") / (2000 - forms.count("plain")) < 0.3
    with pytest.raises(ValueError):
        infill.rearrange_texts(docs, marks=("<<", "<", ">"))


def test_all_documents_are_restored(spark, odd):
    restored = {r.doc_id: r.restored_sha256 for r in infill.infill_documents(spark, odd).collect()}
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert restored == {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in texts}
