"""Likely duplicates against a version that compares every pair of names, on invented names."""

from __future__ import annotations

import random

from regiscope.plans.linkage import likely_duplicate_legal_units, names_to_compare, piece_places, similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def altered(rng, name, times):
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", rng.choice("ABÉ "), rng.choice("XYZ")]) + name[at + rng.randrange(2) :]
    return name


def invented_names():
    rng = random.Random(9)
    out = ["", None, " ", "SHORT", "SHORT", "ABABABABAB", "ABABABABABA", "A" * 30, "A" * 33]
    for _ in range(40):
        name = " ".join(rng.choice(["BOULANGERIE", "ÉNERGIE", "DU", "MONT", "SCI", "LÉON"]) for _ in range(rng.choice([1, 2, 3, 5, 16])))
        out += [altered(rng, name, rng.choice([0, 1, 2, 3, 9])) for _ in range(5)]
    return out


def test_no_close_pair_is_missed(spark):
    names = sorted({n for n in invented_names() if n})
    df = spark.createDataFrame([(d, n) for d in ("75", "2A") for n in names[: 60 if d == "2A" else None]], "dpt string, name string")
    found = {(r.dpt, r.name, r.other, r.distance) for r in similar_names(df).collect()}
    rows = [(r.dpt, r.name) for r in df.collect()]
    expected = {(d, a, b, edits(a, b)) for d, a in rows for e, b in rows if d == e and a != b and 10 * edits(a, b) <= max(len(a), len(b))}
    assert found == expected and len(expected) > 100


def test_a_frequent_word_alone_makes_no_names_worth_comparing(spark):
    rng = random.Random(5)
    names = {f"BOULANGERIE {''.join(rng.choices('ABCDEFGHIJKLMNOPQRSTUVWXYZ', k=14))}" for _ in range(1000)}
    df = spark.createDataFrame([("75", n) for n in sorted(names)], "dpt string, name string")
    assert names_to_compare(df).count() < len(names)


def test_names_are_looked_up_at_few_places():
    places = piece_places()
    assert len(places(15)) < 8 and all(len(places(size)) < 45 for size in range(20, 27)) and len(places(40)) < 150


def test_repeated_and_missing_names(spark):
    """Invented legal units, one of them delivered twice."""
    units = [("1", "BOULANGERIE"), ("1", "BOULANGERIE"), ("2", None), ("3", " "), ("4", "BOULANGERIES"), ("5", "GARAGE"), ("6", "garage"), (None, "GARAGE")]
    lines = [(s, f"{s}1", "true", "75001") for s, _ in units]
    found = likely_duplicate_legal_units(
        spark.createDataFrame(lines, "siren string, siret string, etablissementSiege string, codeCommuneEtablissement string"),
        spark.createDataFrame(units, "siren string, denominationUniteLegale string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [("1", "4", 1), ("1", "4", 1), ("4", "1", 1), ("5", "6", 0), ("6", "5", 0)]


def test_nearest_namesake(spark):
    rng = random.Random(3)
    units = [(f"{i:09}", n if n is None or i % 7 else f"  {n.lower()} ".replace(" ", "  ")) for i, n in enumerate(invented_names())]
    heads = [(s, s + "1", "true", rng.choice(["75001", "75002", "2A004", None, ""])) for s, _ in units if int(s) % 11]
    lines = [*heads, *heads[:5], *[(s, s + "0", "false", "07001") for s, _ in units], *[(s, s + "2", "true", "07001") for s, _ in units[::11]]]
    found = likely_duplicate_legal_units(
        spark.createDataFrame(lines, "siren string, siret string, etablissementSiege string, codeCommuneEtablissement string"),
        spark.createDataFrame(units, "siren string, denominationUniteLegale string"),
    )
    place = {s: (c or "")[:2] for s, _, head, c in sorted(lines, key=lambda x: x[1], reverse=True) if head == "true"}
    known = [(s, " ".join((n or "").upper().split(" ")).strip(), place.get(s)) for s, n in units]
    known = [(s, " ".join(x for x in n.split(" ") if x), p) for s, n, p in known if n.strip() and p]
    expected = {}
    for s, n, p in known:
        near = [(edits(n, m), t) for t, m, q in known if p == q and s != t and 10 * edits(n, m) <= max(len(n), len(m))]
        if near:
            expected[s] = min(near)
    assert {r.siren: (r.distance, r.duplicate_siren) for r in found.collect()} == expected and len(expected) > 30
