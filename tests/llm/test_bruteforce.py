"""Operators against plain versions of their rules, on rows made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np

from beaconlake.llm import embeddings, quality, toxicity


def plain_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_rules(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b c d e", "a " * 9, "a " * 10, "x\n\nx\n \ny", "é #|<b>"]
    texts += ["".join(rnd.choice(["a", "b", "cc", "#d"]) + rnd.choice([" ", " ", "\n", "\r\n"]) for _ in range(rnd.randrange(60))) for _ in range(200)]
    texts += [" ".join(str(rnd.randrange(k)) for _ in range(300)) for k in (3, 8, 20, 1000)]
    texts.append("over and over again it goes " * 40_000)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = quality.with_rules(rows).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {i: plain_rules(t) for i, t in enumerate(texts)}


def test_quotations_of_any_length_are_told_from_abuse():
    weights, long = toxicity._Weights({"wretch": 3.0}), "one two three four five six seven eight nine ten"
    exact = lambda text: toxicity.evidence(text, weights)[0]
    quoted = lambda text: toxicity.evidence(text, weights)[2]
    assert exact(f'he read "{long}" you wretch') == 3.0
    assert quoted(f'he read "{long} you wretch" then') == 3.0
    assert quoted(f"er las „{long} wretch“ vor") == 3.0
    # A mark without a partner neither quotes the rest of its paragraph nor the next one.
    assert exact(f'a 5" pipe and {long} you wretch') == 3.0
    assert exact(f'a 5" pipe\n\nyou wretch, "{long}"') == 3.0


def test_vectors_of_many_cells(spark, monkeypatch):
    """Some thirty pivots, with chains of vectors that cross from cell to cell, copies and pivots close together."""
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 20)
    rnd = np.random.default_rng(5)
    angles = np.concatenate([rnd.uniform(0, 6.28, 300), np.arange(100) * 1e-8, rnd.uniform(0, 6.28, 30)])
    x = np.stack([np.cos(angles), np.sin(angles), np.zeros(len(angles))], 1)
    x[-30:] = rnd.normal(size=(30, 3))
    x = np.concatenate([x, x[:40], rnd.normal(size=(200, 3))]) * rnd.uniform(0.1, 9, (670, 1))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    while (new := np.array([root[row].min() for row in linked])).tolist() != root.tolist():
        root = new
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embeddings.link_vectors(rows).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(x))}


def test_toxic_texts_are_found_and_others_left(spark, data_root):
    """Smaller tables hold too few toxic texts to learn the terms from."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    scored = toxicity.toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    assert scored[scored.toxic == 1].predicted.mean() >= 0.9
    assert scored[scored.toxic == 0].predicted.mean() <= 0.01
