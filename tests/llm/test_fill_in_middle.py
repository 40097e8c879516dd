"""Rearranged texts against a version that works on characters and regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from regiscope.llm.fill_in_middle import CharacterIndex, fill_in_middle, original_text

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "one", "a\n", "  é", "漢字🙂 ß", "has <S> inside", "<", "\tx  y \r\n", "é" * 4000, "a b " * 50_000]


def plain_version(doc_id, text, unit):
    text = text or ""
    units = WORD.findall(text) if unit == "words" else list(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def invented_rows():
    rng = random.Random(11)
    texts = [t for t in ODD for _ in range(12)]
    texts += ["".join(rng.choice(["a", "Bc", "é", "漢", "🙂", " ", "\n", "  ", "<P", ">"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, "no id at all"), (None, None)]


def test_matches_plain_version_and_is_undone(spark):
    rows = invented_rows()
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, form string, n int")
    for unit in ("words", "characters"):
        found = fill_in_middle(df, unit=unit).withColumn("back", original_text(F.col("text"), F.col("form"))).collect()
        assert {r.form for r in found} == {"plain", "psm", "spm"}
        expected = [(d, *plain_version(d, t, unit), t or "") for d, t in rows]
        got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text, r.back) for r in found]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_character_places():
    for text in ["", "abc", "é", "aé漢🙂z🙂", "漢" * 50]:
        data = np.frombuffer(text.encode(), np.uint8)
        characters = np.arange(len(text) + 1)
        places = np.array([len(text[:k].encode()) for k in characters])
        index = CharacterIndex(data)
        assert index.to_bytes(characters).tolist() == places.tolist()
        assert index.to_characters(places).tolist() == characters.tolist()


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
