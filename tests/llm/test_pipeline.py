"""The whole pipeline on invented rows with odd texts and columns named like its results."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _id string, secret_spans int, `__copy` int"


def test_given_columns_stay_and_odd_rows_have_a_result(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    first, second = text(), text()
    texts = [first, first, second + " password = hunter22", None, "", " \n", "12 34", text()]
    rows = [(i, t, "en", None if i == 7 else "s", 1, 0.123, "own", 7, 8) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[-1]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = pipeline.run(spark, str(tmp_path)).collect()
    found = {r["doc_id"]: r for r in out}
    assert set(found) <= {0, 2, 7} and found
    assert all((r["score"], r["_id"], r["secret_spans"], r["__copy"], r["restored"]) == (0.123, "own", 7, 8, True) for r in out)
    assert all("hunter22" not in r["text"] and r["n_chars"] == len(r["text"]) for r in out)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
