"""Relational operators against brute-force versions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from registrar.operators.relational import dense_rank_ids, not_in, rank_within, rows_at_extreme, total_not_below_zero


@settings(max_examples=5, deadline=None)
@given(st.sets(st.integers(min_value=-10**6, max_value=10**6), max_size=60))
def test_dense_rank_ids_follow_key_order(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.rank_id for r in dense_rank_ids(df, "k", start=100, partitions=3).collect()}
    assert got == {k: 100 + i for i, k in enumerate(sorted(keys))}


def test_not_in_follows_three_valued_logic(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    with_null = spark.createDataFrame([(1,), (None,)], "v long")
    without_null = spark.createDataFrame([(1,)], "v long")
    empty = spark.createDataFrame([], "v long")
    assert not_in(left, "x", with_null, "v").count() == 0
    assert [r.x for r in not_in(left, "x", without_null, "v").collect()] == [2]
    assert not_in(left, "x", empty, "v").count() == 3


def test_rows_at_extreme_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", None)], "k string, v int")
    assert sorted(r.k for r in rows_at_extreme(df, "v").collect()) == ["a", "b"]
    assert [r.k for r in rows_at_extreme(df, "v", how="min").collect()] == ["c"]


def test_skip_rows_matches_a_sorted_slice(spark):
    import random

    from registrar.operators.relational import skip_rows

    rng = random.Random(7)
    rows = [(rng.randint(0, 30), rng.choice(["a", "b", "c", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    want = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    for n in (0, 1, 37, 499, 500, 600):
        got = [tuple(r) for r in skip_rows(df, ["k", "v"], n, partitions=4).collect()]
        assert got == want[n:], n


def test_ranks_inside_a_large_group_match_row_numbers(spark):
    rows = [("hot", None if i % 50 == 0 else i * 7 % 1000, i) for i in range(1000)] + [("b", 5, -1), ("b", 4, -2), (None, 3, -3), (None, 2, -4)]
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(5)
    got = {r.id: r.place for r in rank_within(df, "g", ("k", "id"), partitions=7).collect()}
    expected = {}
    for group in ("hot", "b", None):
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        expected |= {r[2]: i for i, r in enumerate(members, start=1)}
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-9, 9)), max_size=40))
def test_totals_never_fall_below_zero(spark, steps):
    start, expected = {1: 0, 2: 5, 3: 20}, {}
    for key, change in steps:
        expected[key] = max(0, expected.get(key, start[key]) + change)
    df = spark.createDataFrame([(k, i, start[k], c) for i, (k, c) in enumerate(steps)], "k int, seq int, start int, change int")
    assert {r.k: r.total for r in total_not_below_zero(df, "k", "seq", "start", "change").collect()} == expected
