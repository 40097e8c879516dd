"""Operators on small tables built here, checked by hand or against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from regiscope.operators import counts, joins, labels, ranking, relational
from regiscope.plans import departments, geography, register


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_join_prefixed_drops_null_and_unmatched_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("c", "y"), (None, "z")], "k string, w string")
    out = joins.join_prefixed(left, right, "k", "etab_")
    assert out.columns == ["k", "etab_v", "w"]
    assert rows(out) == Counter({("a", 1, "x"): 1, ("a", 2, "x"): 1})


def test_prefix_columns_renames_even_without_collision(spark):
    df = spark.createDataFrame([("1", "2", "3")], "siren string, a string, b string")
    assert relational.prefix_columns(df, "siren", "p_").columns == ["siren", "p_a", "p_b"]


def test_decode_labels_keeps_codes_sharing_a_label_apart(spark):
    df = spark.createDataFrame([("x1", 5), ("x2", 7), ("zz", 9), (None, 1)], "code string, n int")
    dictionary = spark.createDataFrame([("x1", "Same "), ("x2", "Same ")], "code string, label string")
    out = labels.decode_labels(df, "code", dictionary)
    assert rows(out) == Counter({("Same ", 5): 1, ("Same ", 7): 1})


def test_filter_known_codes_keeps_each_row_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "code string")
    dictionary = spark.createDataFrame([("a", "A"), ("a", "A again")], "code string, label string")
    assert labels.filter_known_codes(df, "code", dictionary).count() == 2


def test_counts_by_key_drops_null_keys_keeps_null_values(spark):
    df = spark.createDataFrame([("07", "x"), ("07", "x"), ("07", None), (None, "x")], "dpt string, v string")
    out = counts.counts_by_key(df, "v", "dpt")
    assert rows(out) == Counter({("x", 2, "07"): 1, (None, 1, "07"): 1})


def test_counts_multi_target_separates_targets(spark):
    df = spark.createDataFrame(
        [("07", None, "p"), ("07", "a", None), (None, "a", "p")], "dpt string, t1 string, t2 string"
    )
    out = counts.counts_multi_target(df, ["t1", "t2"], "dpt")
    assert rows(out) == Counter(
        {("t1", None, 1, "07"): 1, ("t1", "a", 1, "07"): 1, ("t2", "p", 1, "07"): 1, ("t2", None, 1, "07"): 1}
    )


def test_exact_quantile_interpolates_linearly(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "c bigint")
    (r,) = counts.exact_quantile(df, "c", {"q20": 0.2, "q80": 0.8}).collect()
    assert (r.q20, r.q80) == (1.6, 5.8)
    (b,) = counts.quantile_domain(df, "c").collect()
    assert b.intensity_max == 5


def test_quantile_domain_of_nothing_is_null(spark):
    df = spark.createDataFrame([], "total bigint")
    assert counts.quantile_domain(df).collect()[0].intensity_max is None


def test_filter_frequent_values(spark):
    data = [("a",)] * 1 + [("b",)] * 2 + [("c",)] * 3 + [("d",)] * 10 + [(None,)] * 4
    df = spark.createDataFrame(data, "v string")
    out = counts.filter_frequent_values(df, "v")
    assert out.count() == 15
    assert {r.v for r in out.collect()} == {"b", "c", "d"}


def test_filter_frequent_values_all_equal_keeps_nothing(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    assert counts.filter_frequent_values(df, "v").count() == 0


def test_approx_quantile_matches_exact_on_small_input(spark):
    random.seed(3)
    data = [(random.randint(1, 500),) for _ in range(257)]
    df = spark.createDataFrame(data, "total bigint")
    exact = counts.quantile_domain(df).collect()[0].intensity_max
    approx = counts.approx_quantile_floor(df, "total", 0.8, "x").collect()[0].x
    assert approx == exact


def test_filter_groups_nonzero_sum(spark):
    df = spark.createDataFrame(
        [("g1", 2.5), ("g1", None), ("g2", None), ("g3", 0.0), ("g4", 1.5), ("g4", -1.5)],
        "k string, v double",
    )
    out = relational.filter_groups_nonzero_sum(df, "k", "v")
    assert rows(out) == Counter({("g1", 2.5): 1, ("g1", None): 1})


def test_top_n_cuts_ties_by_code(spark):
    df = spark.createDataFrame([(f"{c:04d}", 5, "07") for c in range(12, 0, -1)], "code string, count bigint, dpt string")
    out = ranking.top_n_per_group(df, "dpt", [F.col("count").desc(), F.col("code").asc_nulls_last()], 10)
    assert sorted(r.code for r in out.collect()) == [f"{c:04d}" for c in range(1, 11)]


def test_labelled_ranking_drops_unknown_codes_before_ranking(spark):
    data = [("9999", 100, "07")] + [(f"{1000 + i}", 50 - i, "07") for i in range(10)]
    df = spark.createDataFrame(data, "code string, count bigint, dpt string")
    dictionary = spark.createDataFrame([(f"{1000 + i}", f"L{i}") for i in range(10)], "code string, label string")
    out = departments.top_legal_categories_by_department(df, dictionary)
    assert out.count() == 10


def test_postal_ranking_ranks_before_dropping_unknown_codes(spark):
    data = [("99.99Z", "75001", 100)] + [(f"{10 + i}.10Z", "75001", 50 - i) for i in range(10)]
    counts_df = spark.createDataFrame(data, "activitePrincipaleUniteLegale string, codes_postaux string, count bigint")
    coords = spark.createDataFrame([("75001", "48,85", "2,35")], "codes_postaux string, latitude string, longitude string")
    dictionary = spark.createDataFrame([(f"{10 + i}.10Z", f"A{i}") for i in range(10)], "code string, label string")
    out = geography.top_activities_by_postal_code(counts_df, coords, dictionary)
    assert out.count() == 9


def test_repeated_coordinate_rows_multiply_counts(spark):
    est = spark.createDataFrame([("1", "75001")] * 3, "siren string, codeCommuneEtablissement string")
    units = spark.createDataFrame([("1", "5499", "10.10Z")], "siren string, categorieJuridiqueUniteLegale string, activitePrincipaleUniteLegale string")
    coords = spark.createDataFrame(
        [("75001", "1", "48,8", "2,3"), ("75001", "2", "48,9", "2,4")],
        "codes_postaux string, code_commune string, latitude string, longitude string",
    )
    merged = register.register_merge(est, units)
    assert register.geo_subset(merged, coords).count() == 6
    located = geography.located_activity_counts(est, units, coords)
    enriched = geography.enrich_postal_counts(located, coords)
    assert sorted(r.df1_count for r in enriched.collect()) == [6, 6]


def test_first_row_per_key_matches_brute_force(spark):
    random.seed(11)
    data = []
    for _ in range(400):
        data.append(
            (
                random.choice(["a", "b", "c", None]),
                random.randint(1, 4),
                random.choice(["p1", "p2", "p3"]),
                random.choice(["1,5", "2.5", None, "-", "0,5"]),
                random.choice(["3,5", None, "1.0"]),
            )
        )
    schema = "df1_activitePrincipaleUniteLegale string, df1_count bigint, codes_postaux string, latitude string, longitude string"
    df = spark.createDataFrame(data, schema)
    got = {r[0]: tuple(r)[1:] for r in geography.first_activity_rows(df).collect()}

    def num(t):
        if t is None:
            return None
        try:
            return float(t.replace(",", "."))
        except ValueError:
            return None

    def key(r):
        lat, lon = num(r[3]), num(r[4])
        return (-r[1], r[2], lat is None, lat or 0.0, lon is None, lon or 0.0, r[3] is None, r[3] or "", r[4] is None, r[4] or "")

    expected = {}
    for r in sorted((r for r in data if r[0] is not None), key=key):
        expected.setdefault(r[0], (r[1], r[3], r[4]))
    assert got == expected


def test_sorted_options_use_character_codes(spark):
    df = spark.createDataFrame([("30",), ("2A",), ("07",), ("29",), ("2A",)], "dpt string")
    out = ranking.sorted_options(df, "dpt").orderBy("position").collect()
    assert [(r.position, r.dpt) for r in out] == [(1, "07"), (2, "29"), (3, "2A"), (4, "30")]


def test_ranked_slice(spark):
    df = spark.createDataFrame(
        [("b", 5, "13"), ("a", 5, "13"), ("c", 9, "13"), ("z", 99, "75")], "label string, total bigint, dpt string"
    )
    out = ranking.ranked_slice(df, "dpt", "13").orderBy("position").collect()
    assert [tuple(r) for r in out] == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_post_process_counts_skips_undeclared_targets(spark):
    a = spark.createDataFrame([(1,)], "n int")
    b = spark.createDataFrame([(2,)], "n int")
    out = counts.post_process_counts({"t1": a, "t2": b}, {"t1": lambda df: df.withColumn("m", F.lit(1))})
    assert list(out) == ["t1"] and out["t1"].columns == ["n", "m"]
    assert set(counts.post_process_counts({"t1": a, "t2": b})) == {"t1", "t2"}


def test_union_all_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x")], "code string, label string")
    b = spark.createDataFrame([("1",)], "code string")
    out = relational.union_all(a, b, a)
    assert rows(out) == Counter({("1", "x"): 2, ("1", None): 1})


def test_merged_key_counts_equal_row_level_counts(spark):
    random.seed(5)
    est = [(str(random.choice([1, 1, 1, 2, 3, 4, 99])), random.choice(["07001", "2A004", None, "", "7"])) for _ in range(300)]
    units = [(str(i), random.choice(["1000", "5499", None]), random.choice(["10.10Z", None])) for i in range(1, 5)]
    e = spark.createDataFrame(est, "siren string, codeCommuneEtablissement string")
    u = spark.createDataFrame(units, "siren string, categorieJuridiqueUniteLegale string, activitePrincipaleUniteLegale string")
    fast = departments.counts_by_department(e, u)
    slow = departments.counts_by_department_from_merged(register.register_merge(e, u))
    assert rows(fast) == rows(slow)
    assert rows(fast.repartition(7)) == rows(slow)


def test_rename_positional_gives_display_names(spark):
    df = spark.createDataFrame([("Société ", 3, "07")], "label string, total bigint, dpt string")
    out = relational.rename_positional(df, ["Catégorie Juridique", "Total", "Departement"])
    assert out.columns == ["Catégorie Juridique", "Total", "Departement"]
    assert rows(out) == rows(df)


def test_filter_code_prefix_literal_and_pattern(spark):
    df = spark.createDataFrame([("2A004",), ("2a004",), ("2B001",), (None,), ("",), ("2A",)], "c string")
    assert {r.c for r in relational.filter_code_prefix(df, "c", "2A").collect()} == {"2A004", "2A"}
    assert {r.c for r in relational.filter_code_prefix(df, "c", "2[AB]", regex=True).collect()} == {"2A004", "2B001", "2A"}


def test_hot_key_split_merge_equals_plain_merge(spark):
    random.seed(23)
    # Made-up register rows: one siren holds a third of the lines, one has no legal unit.
    lines = [("1", f"c{i % 7}") for i in range(300)] + [(str(random.randint(2, 60)), None) for _ in range(600)]
    lines += [("999", "x")] * 5
    e = spark.createDataFrame(lines, "siren string, codeCommuneEtablissement string")
    u = spark.createDataFrame([(str(i), f"cat{i % 3}") for i in range(1, 61)], "siren string, categorieJuridiqueUniteLegale string")
    plain = register.register_merge(e, u)
    split = register.register_merge_splitting_hot_keys(e, u, min_share=0.2)
    assert split.columns == plain.columns
    assert rows(split) == rows(plain)
    assert [r.siren for r in register.heavy_keys(e, "siren", 0.2).collect()] == ["1"]


def test_sorted_options_number_many_values_across_partitions(spark):
    random.seed(29)
    # Made-up labels with accents, case and trailing spaces, spread over partitions.
    words = {f"{random.choice(['é', 'a', 'Z', 'z', ' '])}{random.randint(0, 10**6)}{random.choice(['', ' '])}" for _ in range(3000)}
    df = spark.createDataFrame([(w,) for w in words] * 2, "label string").repartition(7)
    got = [(r.position, r.label) for r in ranking.sorted_options(df, "label").collect()]
    expected = list(enumerate(sorted(words, key=lambda w: w.encode("utf-8")), start=1))
    assert sorted(got) == expected


def test_top_n_per_group_matches_brute_force(spark):
    random.seed(31)
    data = [
        (random.choice(["07", "2A", "75", None]), random.choice([None, *"abcdefghijklmn"]), random.randint(1, 6))
        for _ in range(500)
    ]
    df = spark.createDataFrame(data, "dpt string, code string, count bigint")
    out = ranking.top_n_per_group(df, "dpt", [F.col("count").desc(), F.col("code").asc_nulls_last()], 3)
    got = Counter(tuple(r) for r in out.collect())
    expected = Counter()
    for dpt in {d for d, _, _ in data if d is not None}:
        group = [r for r in data if r[0] == dpt]
        group.sort(key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        expected.update(group[:3])
    assert got == expected


def test_counts_multi_target_match_brute_force(spark):
    random.seed(37)
    data = [tuple(random.choice([None, "x", "y", "z"]) for _ in range(3)) for _ in range(400)]
    df = spark.createDataFrame(data, "dpt string, t1 string, t2 string")
    got = Counter({(r.target, r.code, r.dpt): r["count"] for r in counts.counts_multi_target(df, ["t1", "t2"], "dpt").collect()})
    expected = Counter()
    for dpt, t1, t2 in data:
        if dpt is not None:
            expected[("t1", t1, dpt)] += 1
            expected[("t2", t2, dpt)] += 1
    assert got == expected


def test_geo_subset_can_keep_unlocated_rows(spark):
    merged = spark.createDataFrame(
        [("5499", "10.10Z", "75001"), ("1000", None, "99999")],
        "categorieJuridiqueUniteLegale string, activitePrincipaleUniteLegale string, etab_codeCommuneEtablissement string",
    )
    coords = spark.createDataFrame([("75001", "48,8", "2,3")], "codes_postaux string, latitude string, longitude string")
    assert register.geo_subset(merged, coords).count() == 1
    kept = register.geo_subset(merged, coords, how="left")
    assert rows(kept) == Counter({("5499", "10.10Z", "48,8", "2,3", "75001"): 1, ("1000", None, None, None, None): 1})
