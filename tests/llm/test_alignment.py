"""Links between two tokenizers against a plain restatement over all pairs."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from beaconlake.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read() for n in (alignment.RANK_FILE, alignment.PIECE_FILE)]
    return alignment.Tokenizers(*files)


def by_hand(tokenizers, texts):
    """Counts, best links, sum of counts and written groups of each text."""
    aligned = []
    for text in texts:
        a, b = (ids(["x" if text is None else text])[0] for ids in (tokenizers.first, tokenizers.second))
        raw = [[names[i] for i in ids] for names, ids in ((tokenizers.bytes_first, a), (tokenizers.bytes_second, b))]
        if not text or any(b"".join(r) != b" " + text.encode() for r in raw):
            aligned.append(([], [], []))
            continue
        ends = [np.cumsum([len(x) for x in r]).tolist() for r in raw]
        groups, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, end) if low < e <= cut] for ids, end in zip((a, b), ends)])
            low = cut
        aligned.append((a, b, groups))
    links = [[(x, y) for left, right in groups for x in left for y in right] for _, _, groups in aligned]
    held = Counter(pair for of_text in links for pair in set(of_text))
    highest = {}
    for (x, _), n in held.items():
        highest[x] = max(n, highest.get(x, 0))
    return [(len(a), len(b), len(groups), len(found), sum(held[p] == highest[p[0]] for p in found), sum(held[p] for p in found),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
            for (a, b, groups), found in zip(aligned, links)]


def test_alignment_matches_all_pairs(spark, tokenizers, monkeypatch):
    # One text a block, so that runs of many blocks are merged.
    monkeypatch.setattr(alignment, "slices", lambda batch, at: (batch.slice(i, 1) for i in range(batch.num_rows)))
    texts = [None, "", " ", "a", "Internationalisation of naïve façades, 12345 times", "the cat and the dog", "the cat and the dog",
             "thecat andthe dog", "<|endoftext|><s>", "🦜🦜 日本語のテキスト", "the marker ▁ is no space", "\x00\r\n\t", "tokenised " * 3000, " " * 500]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")], "doc_id long, text string, rows string")
    expected = by_hand(tokenizers, [*texts, texts[5]])
    got = sorted(map(tuple, alignment.align_tokenizers(df).collect()))
    columns = alignment.align_tokenizers(df.limit(0)).columns
    assert columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    flat = sorted((i, *e) for i, e in zip([*range(len(texts)), 5], expected))
    assert got == flat
    # The piece tokenizer turns a marker into a space, so that text has no tokens.
    assert [r[1:] for r in got if r[0] == 10] == [(0, 0, 0, 0, 0, 0, "")]


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
