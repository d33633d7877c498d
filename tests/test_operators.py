"""Tests for the generic operators, checked against brute-force Python implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from coverbook.operators import graphs, joins
from coverbook.operators.columns import normalize_names
from coverbook.operators.numbering import number_rows
from coverbook.operators.sequences import (
    OrderedGroups,
    next_non_null,
    max_before,
    previous,
    sum_before,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def test_ordered_scans_match_per_key_loop(session):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 2, None, rng.randrange(50)]), position, rng.randint(-9, 9))
        for position in range(2_000)
    ]
    rows = [
        (key, position, value if position % 400 < 100 else None)
        for key, position, value in rows
    ]
    df = session.createDataFrame(rows, "key int, at int, value int")
    value = col("value")
    scanned = OrderedGroups("key", ["at"], like=df).scan(
        df,
        a=previous("at"),
        b=next_non_null(value),
        c=sum_before(value),
        d=max_before(value),
    )

    expected = []
    for _, group in groupby(
        sorted(row for row in rows if row[0] is not None), lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            lead = next(
                (value for *_, value in group[index + 1 :] if value is not None), None
            )
            lag = (group[index - 1][1],) if index else None
            expected.append(
                (*row, lag, lead, sum(preceding), max(preceding, default=None))
            )
    assert collect_sorted_rows(scanned) == expected


def test_hot_key_is_scanned_by_multiple_tasks(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1_000_000).selectExpr("0 AS key", "id")
    scanned = OrderedGroups("key", ["id"], like=df).scan(df, place=sum_before(lit(1)))
    partition_counts = (
        scanned.filter("place = id").groupBy(spark_partition_id()).count()
    )
    sizes = [count for _, count in partition_counts.collect()]
    assert sum(sizes) == 1_000_000
    assert max(sizes) < 400_000


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1_000).selectExpr("(id * 37) % 1000 AS place")
    numbered = number_rows(df, ["place"], "number", after=2**40)
    assert collect_sorted_rows(numbered) == [
        (2**40 + index + 1, index) for index in range(1_000)
    ]


def test_null_keys_match_only_in_null_safe_lookup(session):
    df = session.createDataFrame([(None,), (0,), (1,)], "key int")
    lookup_df = session.createDataFrame(
        [(None, "null"), (1, "one")], "key int, name string"
    )
    assert collect_sorted_rows(joins.lookup(df, lookup_df, "key")) == [
        (None, None),
        (0, None),
        (1, "one"),
    ]
    matched = joins.lookup(df, lookup_df, "key", nulls_match=True)
    assert collect_sorted_rows(matched) == [(None, "null"), (0, None), (1, "one")]


def test_lookup_many_returns_each_match_once_for_hot_keys(session):
    matches = (
        [(1, number) for number in range(450)] + [(2, 0)] * 450 + [(3, None), (None, 0)]
    )
    lookup_df = session.createDataFrame(matches, "key int, value int")
    df = session.createDataFrame([(None,), (1,), (1,), (2,), (3,), (4,)], "key int")
    expected = [(None, None), *matches[:450] * 2, *matches[450:-1], (4, None)]
    assert Counter(
        collect_sorted_rows(joins.lookup_many(df, lookup_df, "key", ["value"]))
    ) == Counter(expected)


@pytest.mark.parametrize("changes", [5, 200])
def test_as_of_join_returns_version_effective_on_date(session, changes):
    rng = random.Random(changes)
    days = [date(2012, 1, 1) + timedelta(offset) for offset in range(400)]
    versions = [(None, "keyless", days[0], None), (3, "closed", days[10], days[20])]
    for key, count in ((1, changes), (2, 3)):
        bounds = [*sorted(rng.choices(days[30:-30], k=count)), None]
        versions += [
            (key, f"{key}.{n}", *interval)
            for n, interval in enumerate(pairwise(bounds))
        ]
    rows = [(key, day) for key in (None, 1, 2, 3, 4) for day in (None, *days)]

    def find_version(key, day):
        candidates = [
            version for version in versions if key and day and version[0] == key
        ]
        return next(
            (
                name
                for _, name, start, end in candidates
                if start <= day < (end or date.max)
            ),
            None,
        )

    schema = "key int, name string, effective_from date, effective_to date"
    result = joins.join_as_of(
        session.createDataFrame(rows, "key int, day date"),
        session.createDataFrame(versions, schema),
        "key",
        "day",
    )
    assert collect_sorted_rows(result) == [
        (key, day, find_version(key, day)) for key, day in rows
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-100, 2_000), 1_500)
    chain = nodes[:600]
    star = nodes[600:1_200]
    sorted_chain = sorted(nodes[1_200:])
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise(sorted_chain),
    ]
    labels = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = [
        (node, min(group))
        for group in (chain, star, sorted_chain)
        for node in sorted(group)[1:]
    ]
    assert collect_sorted_rows(labels) == sorted(expected)


def test_group_is_connected_by_one_edge_per_member(spark):
    members = spark.createDataFrame(
        [
            *[(node, "shared") for node in range(100)],
            (100, None),
            (101, None),
            (102, "alone"),
        ],
        "node long, address string",
    )
    edges = collect_sorted_rows(graphs.build_group_edges(members, "node"))
    assert Counter(hub for _, hub in edges) == {0: 100}


def test_find_roots_returns_root_and_depth(spark):
    edges = spark.range(1, 300).selectExpr("id AS node", "id - 1 AS parent")
    assert collect_sorted_rows(graphs.find_roots(edges)) == [
        (n, n - 1, 0, n) for n in range(1, 300)
    ]


def test_normalize_names_rejects_colliding_columns(spark):
    with pytest.raises(ValueError, match="mean the same: city"):
        normalize_names(spark.sql("SELECT 1 AS `City `, 2 AS city"))
