"""Repeated-string removal against a brute-force version on small invented texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from regiscope.llm.substring_dedup import without_repeated_strings


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = Counter()
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


def invented_texts(length):
    rng = random.Random(length)
    word = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [word(rng.choice([length - 3, length, 2 * length, 5 * length])) for _ in range(8)]
    texts = []
    for _ in range(40):
        text = "".join(rng.choice(shared) if rng.random() < 0.5 else word(rng.randrange(3 * length)) for _ in range(4))
        texts.append(text)
        if rng.random() < 0.3:
            at = rng.randrange(len(text) + 1)
            texts.append(text[:at] + word(1) + text[at:])
    return [*texts, texts[0], "a" * (3 * length), "ab" * length, "a" * (length - 1), None, "", None]


@pytest.mark.parametrize("length", [40, 200])
def test_matches_brute_force(spark, length):
    texts = invented_texts(length)
    rows = [(i // 2 if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, first string").repartition(5)
    found = without_repeated_strings(df, length).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == brute_force(texts, length)


def test_empty_table(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
