"""The similarity join against a brute-force version on small invented texts."""

from __future__ import annotations

import random
import re

from regiscope.llm import jaccard_join
from regiscope.llm.components import connected_components
from regiscope.llm.jaccard_join import one_per_group, similar_groups


def brute_force(rows, width=5, percent=75):
    sets = {}
    for doc_id, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                union = len(sets[a] | sets[b])
                linked = union and 100 * len(sets[a] & sets[b]) >= percent * union
                if linked and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    return {d: (len(sets[d]), group[d]) for d in sets}


def invented_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, doc_id = [], 0
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 5, 30, 80]))]
        for _ in range(rng.choice([1, 2, 7, 20])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(words)
            doc_id += rng.choice([1, 1, 3])
            rows.append((doc_id, " ".join(text)))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "one two", "É a b c d", "é a b c d", "x " * 4000]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(spark):
    rows = invented_texts()
    df = spark.createDataFrame([(d, t, 1, "z") for d, t in rows], "doc_id long, text string, n int, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df).collect()}
    assert found == brute_force(rows)
    kept = one_per_group(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, g) in found.items() if d == g}


def test_shared_passages_keep_every_link(spark, monkeypatch):
    """Unrelated texts share a passage, some texts chain across groups, and blocks hold three texts."""
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 3)
    rng = random.Random(8)
    passages = [[f"p{k}x{i}" for i in range(50)] for k in range(3)]
    rows = []
    for k in range(14):
        own = [f"o{k}x{i}" for i in range(rng.choice([4, 9, 14, 60]))]
        for step in range(rng.choice([1, 2, 4])):
            # Each step replaces more of the text's own words, so the ends of a chain are not linked.
            changed = [f"c{k}x{step}"] * (2 * step) + own[2 * step :]
            rows.append((len(rows), " ".join(passages[k % 3] + changed)))
    rows.append(rows[0])
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    odd = [(5, 5), (None, 3), (3, None), (300, 7), (300, 7)]
    found = connected_components(spark.createDataFrame(path + star + odd, "a long, b long"))
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, 300, *range(200, 260)]} | {5: 5}
    assert {r.node: r.component for r in found.collect()} == expected
