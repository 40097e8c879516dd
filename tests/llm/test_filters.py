"""Line blocks, benchmark items, classifiers and page rules on small invented rows."""

from __future__ import annotations

import random

import pytest

from regiscope.llm.decontamination import benchmark_hits, budget, least_edits, without_benchmark
from regiscope.llm.line_dedup import patience_matches, repeated_lines, without_repeated_lines
from regiscope.llm.quality import train_quality_model, with_quality
from regiscope.llm.toxicity import train_chain, with_toxicity
from regiscope.llm.url_rules import judged_pages

LONG = "a line that is long enough to be rare by chance number {} " + "x" * 20


def test_patience_aligns_unique_lines_in_order():
    assert patience_matches(list("abcdx"), list("ybcza")) == [(1, 1), (2, 2)]
    assert patience_matches(list("aab"), list("aab")) == [(0, 0), (1, 1), (2, 2)]


def test_alignment_finds_blocks_of_unique_lines(monkeypatch):
    def doc(lines):
        return [{"at": at, "line": line, "chars": 40} for at, line in enumerate(lines) if line]

    # 0 stands for a line of the document's own; one block was moved, and a single line is too short.
    earlier, later = doc([1, 2, 3, 0, 4, 5, 0, 6]), doc([4, 5, 0, 1, 2, 3, 6, 0])
    assert repeated_lines(earlier, later, 60) == [0, 1, 3, 4, 5]
    # Sorted the other way, no two lines keep their order; each is long enough alone.
    assert repeated_lines(doc(range(1, 3001)), doc(range(3000, 0, -1)), 40) == list(range(3000))
    monkeypatch.setattr("regiscope.llm.line_dedup.patience_matches", lambda a, b: [])
    assert repeated_lines(earlier, later, 60) == []


def test_repeated_lines_leave_the_later_document(spark):
    a, b, c = (LONG.format(i) for i in range(3))
    rows = [
        (1, f"{a}\nshort\n{b}"),
        (2, f"own line\n{a}\nshort\n{b}\nend"),
        (3, f"{b}\n{a}\nshort"),
        (4, "short\nshort"),
        (5, c),
        (5, c),
        (6, None),
        (None, a),
        (7, ""),
    ]
    df = spark.createDataFrame([(d, t, 9, "id") for d, t in rows], "doc_id long, text string, lines_removed int, id string")
    found = sorted(without_repeated_lines(df).select("doc_id", "text", "lines_removed").collect(), key=str)
    expected = [(1, rows[0][1], 0), (2, "own line\nend", 3), (3, "", 3), (4, "short\nshort", 0), (5, c, 0), (5, c, 0), (6, None, 0), (None, a, 0), (7, "", 0)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_blocks_of_short_lines_leave_the_later_document(spark):
    verse = "roses are red\nviolets are blue\nsugar is sweet\nand so are you, my dear"
    rng = random.Random(3)
    lines = ["", "ab", "a line of 20 letters", "thirty letters are in this one", "and another thirty of them here", LONG.format(7)]
    docs = [verse, f"own\n{verse}\nend", "roses are red\nviolets are blue"]
    docs += ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    expected, seen = {}, set()
    for doc_id, text in enumerate(docs):
        parts = text.split("\n")
        blocks = [(i, j) for i in range(len(parts)) for j in range(i + 1, len(parts) + 1) if sum(map(len, parts[i:j])) >= 60]
        gone = {k for i, j in blocks if tuple(parts[i:j]) in seen for k in range(i, j)}
        expected[doc_id] = ("\n".join(x for k, x in enumerate(parts) if k not in gone), len(gone))
        seen |= {tuple(parts[i:j]) for i, j in blocks}
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert expected[1] == ("own\nend", 4) and expected[2][1] == 0
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == expected


def brute_force_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (char != other))
    return min(row)


def test_bit_vectors_give_the_edit_distance():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (90, 120))
        assert least_edits(item, text, 1000) == brute_force_edits(item, text)


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(20)) for i in range(5)] + [(8, "few words"), (9, None)]
    edited = list(items[1][1])
    for at in rng.sample(range(len(edited)), budget(items[1][1], 6)):
        edited[at] = "#"
    docs = [(1, f"{text(30)}\n{items[0][1].upper()} {text(5)}"), (2, text(9) + "".join(edited)), (3, text(60)), (4, None), (5, "few words"), (6, "")]
    documents = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_hits(documents, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (5, 8)}
    assert found[1, 0] == 0 < found[2, 1] <= budget(items[1][1], 6)
    assert {r.doc_id for r in without_benchmark(documents, benchmark).collect()} == {3, 4, 6}
    assert benchmark_hits(documents, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = [(1, "Paris"), (2, "12"), (3, "what is a prime number?"), (4, " \n"), (5, "\u9996\u90fd")]
    docs = [(1, "a comparison of 112 towns"), (2, "comparison: PARIS, 12."), (3, "so what is a prime numbr?"), (4, "\u6cd5\u56fd\u9996\u90fd\u5df4\u9ece")]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, benchmark_hits(documents, benchmark).collect())) == [(2, 1, 0), (2, 2, 0), (3, 3, 1), (4, 5, 0)]


def test_benchmark_items_with_one_text_are_all_found(spark):
    question = "Which river flows through the old town of the capital?"
    items = [(1, question), (2, question), (3, question.upper().replace(" ", "  ")), (3, question), (4, "another question that no text has")]
    documents = spark.createDataFrame([(1, f"Quiz. {question}"), (2, "nothing")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, benchmark_hits(documents, benchmark).collect())) == [(1, 1, 0), (1, 2, 0), (1, 3, 0)]
    assert [r.doc_id for r in without_benchmark(documents, benchmark).collect()] == [2]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; bad texts shout, and toxic ones hold one of two made-up insults."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeiourtn") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    docs, labels = [], []
    for i in range(1200):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        good, toxic = int(rng.random() < 0.7), int(rng.random() < 0.3)
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["zorgface", "quimble"]))
        docs.append((i, " ".join(text if good else [f"{w.upper()}!!" for w in text]), 0.5))
        labels.append((i, good, toxic, int(toxic and "zorgface" in text)))
    docs += [(2000, None, 0.5), (2001, "", 0.5), (2001, " \n", 0.5), (None, "some words", 0.5)]
    labels += [(None, 1, 1, 0), (2000, None, None, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score double"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int, face int"),
    )


def test_quality_scores_hold_on_unseen_texts(spark, labelled):
    documents, labels = labelled
    rows = with_quality(documents, train_quality_model(documents, labels)).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    truth = {r.doc_id: r.quality for r in labels.where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").collect()}
    unseen = [(r.score >= 0.7) == truth[r.doc_id] for r in rows if r.doc_id in truth]
    assert sum(unseen) / len(unseen) > 0.95
    empty = documents.limit(0)
    assert with_quality(empty, train_quality_model(empty, labels)).count() == 0


def test_toxicity_holds_on_unseen_texts(spark, labelled):
    documents, labels = labelled
    chain = train_chain(documents, labels.where("doc_id < 900"), ["face", "toxic"])
    rows = with_toxicity(documents, chain, ["face", "toxic"]).collect()
    truth = {r.doc_id: (r.face, r.toxic) for r in labels.where("doc_id between 900 and 1999").collect()}
    unseen = [(r.p_face >= 0.5, r.p_toxic >= 0.5) == truth[r.doc_id] for r in rows if r.doc_id in truth]
    assert len(rows) == documents.count() and sum(unseen) / len(unseen) > 0.95


def test_page_rules_and_aliases(spark):
    canonical = '<link href="{}" rel="canonical">'
    rows = [
        (1, "https://A.example.com/en/x?q#f", None),
        (2, "http://www.example.com/en/x", canonical.format("http://a.example.com/en/x?q")),
        (3, "http://other.org/p", '<META http-equiv="refresh" content="0; url=//a.example.com/en/x?q">'),
        (4, "http://third.org/", canonical.format("http://other.org/p")),
        (5, "http://third.org/free", ""),
        (6, "no address", "canonical"),
        (7, None, canonical.format("/x")),
        (8, "http://x.com", None),
        (9, "http://logged.org/a", None),
    ]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, verdict string")
    redirects = spark.createDataFrame([("http://logged.org/a", "https://third.org/#x")], "source string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_pages(pages, rules, redirects).collect()}
    assert found == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("other.org", "/p", None, "block"),
        4: ("third.org", "/", None, "block"),
        5: ("third.org", "/free", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("x.com", "", None, "allow"),
        9: ("logged.org", "/a", None, "block"),
    }
    assert judged_pages(pages.limit(0), rules).count() == 0
