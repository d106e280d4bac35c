"""The robust estimate against all subsets, and columns with clashing names."""

import itertools
import math

import numpy as np
import pytest

from sensorlog.llm import decontamination, quality, simhash, surrogates

SHARE = 0.75


def smallest_determinant(rows):
    """Centre and determinant of the best subset, found by trying every one."""
    size = math.ceil(SHARE * len(rows))
    freedom = rows.shape[1]
    scale = SHARE / quality.chi_square_share(quality.chi_square_quantile(SHARE, freedom), freedom + 2)
    best = (math.inf, None)
    for chosen in itertools.combinations(range(len(rows)), size):
        part = rows[list(chosen)]
        cov = scale * np.cov(part.T, bias=True) + quality.SPREAD**2 * np.eye(freedom)
        best = min(best, (np.linalg.det(cov), tuple(part.mean(axis=0))))
    return best


@pytest.mark.parametrize("far", [(60, 5), (20, 90)])
def test_estimate_equals_best_subset(spark, far):
    near = [(10, 10), (11, 14), (13, 9), (15, 17), (12, 12), (9, 13), (14, 15), (10, 10), (16, 11)]
    rows = near + [far, (far[0] + 1, far[1] + 2), far]
    vectors = [("=en", "=a", *v, rows.count(v)) for v in set(rows)]
    got = quality.robust_fits(spark.createDataFrame(vectors, "lang string, source string, x long, y long, n long"), ["x", "y"], SHARE)
    fit = got.first().fit
    determinant, center = smallest_determinant(np.array(rows, float))
    assert (fit.center_0, fit.center_1) == pytest.approx(center)
    assert fit.cov_0_0 * fit.cov_1_1 - fit.cov_1_0**2 == pytest.approx(determinant)


def test_columns_with_clashing_names_stay(spark):
    # Made-up documents; the other columns bear names that the operators use themselves.
    names = ["quality", "leaks", "hash", "attempts", "row", "counts", "distance", "first", "fingerprint", "n"]
    text = "Frau Anna Schmidt wrote " + " ".join(f"word{i}" for i in range(30))
    rows = [(i, text if i < 3 else None, "en", "a", *names) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    bench = spark.createDataFrame([("q", "word1 word2 word3")], "item_id string, text string")
    results = {
        "good": quality.keep_good(docs), "one of each": simhash.keep_one_of_each(docs),
        "clean": decontamination.remove_passages(docs, bench), "replaced": surrogates.replace_entities(docs, "key"),
    }
    for step, kept in {"good": 3, "one of each": 2, "clean": 4, "replaced": 4}.items():
        assert results[step].columns == docs.columns
        got = results[step].collect()
        assert [tuple(r)[4:] for r in got] == [tuple(names)] * kept, step
    assert quality.judge_quality(docs).where("quality.kept").count() == 3
