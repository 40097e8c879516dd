"""Resampling against a version that hashes every n-gram on its own and sorts all documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from regiscope.llm import importance_resampling
from regiscope.llm.importance_resampling import cutoff_key, joined_crc, resampled


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_version(documents, target, percent, least_words):
    described = [(d, *features(t)) for d, t in documents if d is not None]
    s = Counter(b for _, t in documents for b in features(t)[1])
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, n_words, buckets in described:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((n_words, doc_id, len(buckets), weight, score))
    may_go = sorted((-score, d) for n, d, _, _, score in rows if n >= least_words)
    drawn = may_go[: percent * len(may_go) // 100]
    out = []
    for _, doc_id, n, weight, score in rows:
        rank = drawn.index((-score, doc_id)) + 1 if (-score, doc_id) in drawn else None
        if rank:
            drawn[rank - 1] = None  # a repeated row takes the next place
        out.append((doc_id, n, weight, score, rank))
    return out


def invented_rows():
    rng = random.Random(6)
    words = ["the", "Cat", "é", "漢字", "x1", "z" * 40, "q" * 70, "y" * 5000, "b", "of", "Und"]
    texts = [None, "", "...", "one", "ONE  two", "a-b_c\n d"]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(250)]
    rows = list(enumerate(texts))
    return [*rows, *rows[40:44], (None, "no id but it counts")]


def test_matches_plain_version(spark):
    rows, target = invented_rows(), ["The cat of 漢字", None, "", "und und b x1 of the cat " * 9]
    df = spark.createDataFrame([(d, t, 7, 0.5) for d, t in rows], "doc_id long, text string, rank int, score double")
    like = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least_words in [(5, 20), (60, 0)]:
        found = [tuple(r) for r in resampled(df, like, percent, least_words).collect()]
        assert sorted(found, key=str) == sorted(plain_version(rows, target, percent, least_words), key=str)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(k, f"word{k} " * 30) for k in range(40)], "doc_id long, text string")
    assert resampled(empty, some).count() == 0
    assert sorted(r.rank for r in resampled(some, empty).collect() if r.rank) == [1, 2]


def test_cutoff_is_exact_at_every_place(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "GROUP_ROWS", 3)
    rng = random.Random(2)
    keys = [(rng.randrange(-9, 9), rng.randrange(12)) for _ in range(70)]
    df = spark.createDataFrame(keys, "a long, b long").repartition(5).persist()
    for place in (1, 2, 17, 35, 69, 70):
        assert cutoff_key(df, place) == sorted(keys)[place - 1]


def test_joined_checksums():
    for length in (0, 1, 63, 64, 65, 4095, 4096, 300_000):
        first, second = b"some text", b"\x00\xffz" * (length // 3) + b"k" * (length % 3)
        found = joined_crc(np.array([zlib.crc32(first)], np.uint32), np.array([zlib.crc32(second)], np.uint32), np.array([length]))
        assert found.tolist() == [zlib.crc32(first + second)]
