"""All stages in order over invented documents, with columns named like those that the stages add."""

from __future__ import annotations

import random

import corpus_pipeline
from regiscope.llm.staging import staged

OWN = {"score": 42.0, "lines_removed": "own", "length": 7, "repeat": 1, "leaking": 2, "_id": 3, "text_hash": 4, "found_id": 5}
WORDS = [f"word{i}" for i in range(400)]


def invented_tables(spark, folder):
    rng = random.Random(12)

    def lines(n):
        return [" ".join(rng.choice(WORDS) for _ in range(12)) + "." for _ in range(n)]

    good = [lines(30) for _ in range(60)]
    item = " ".join(rng.choice(WORDS) for _ in range(40))
    texts = ["\n".join(x) for x in good]
    texts.append("\n".join([*good[0][:12], "a changed line", *good[0][13:]]))  # 60: a copy but for one line
    texts.append("\n".join([*lines(10), *good[1][:8], *lines(10)]))  # 61: has a block of document 1
    texts.append(" ".join(reversed(texts[2].split())) + " " + item)  # 62: has the benchmark item
    texts.append(texts[3].replace("\n", " ").replace(".", "", 3))  # 63: a near copy written on one line
    texts += [" ".join("!!" + rng.choice(WORDS).upper() for _ in range(60)) for _ in range(60)]  # 64 on: bad texts
    texts += [None, "", texts[5]]  # 124 to 126
    rows = [(i, t, *OWN.values()) for i, t in enumerate(texts)]
    names = ", ".join(f"{c} {t}" for c, t in zip(OWN, ("double", "string", "int", "int", "int", "int", "int", "int"), strict=True))
    spark.createDataFrame(rows, f"doc_id long, text string, {names}").write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(i < 64), 0) for i in range(124)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_every_stage_takes_effect_and_keeps_the_columns(spark, scratch):
    texts = invented_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns
        rows = docs.collect()
        assert all({c: r[c] for c in OWN} == OWN for r in rows)
        kept[name] = {r.doc_id: r.text for r in rows}
    clean = set(range(60))
    assert clean | {60, 61, 62, 63} <= set(kept["quality"]) and not set(range(64, 124)) & set(kept["quality"])
    assert 60 not in kept["lines"] and 126 not in kept["lines"] and len(kept["lines"][61]) < len(texts[61])
    assert 63 in kept["lines"] and 63 not in kept["near copies"]
    assert 62 in kept["near copies"] and 62 not in kept["benchmark"]
    assert all(kept["benchmark"][i] == texts[i] for i in clean)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in pieces.collect()} == set(kept["benchmark"])
