"""People behind several customer numbers, and the chance that customers order again."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from velostar.operators import linked_groups
from velostar.plans import identities, jobs, retention


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def groups_of(ids, linked) -> dict[int, int]:
    """The smallest member of each id's group, by plain relabelling."""
    to = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((to[a], to[b]))
        to = {i: low if g == high else g for i, g in to.items()}
    return to


def test_groups_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain[::2] + chain[1::2] + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3), (60, 61), (60, 61), (61, 60)]
    got = dict(linked_groups(spark.createDataFrame(links, "a long, b long")).collect())
    ends = [(a, b) for a, b in links if a is not None and a != b]
    assert got == groups_of({i for link in ends for i in link}, ends)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).collect() == []


def test_matching_names_equal_a_comparison_of_all(spark):
    """Made-up names with random typing errors, short and long ones, on two birth dates."""
    draw = random.Random(5)

    def mistyped(name: str) -> str:
        for _ in range(draw.randint(0, 3)):
            i = draw.randrange(len(name) + 1)
            name = name[:i] + draw.choice(["", "a", "é", "😀"]) + name[i + draw.randint(0, 1) :]
        return name

    bases = ["a b", "ab c", "anna berg", "änne börg", "maria de la cruz", "x" * 70 + " " + "y" * 80]
    names = [(i, date(1990, 1, 1 + i % 2), mistyped(draw.choice(bases))) for i in range(1, 160)]
    names += [(i, day, name) for i, (_, day, name) in enumerate(names[:20], 300)]
    names = [row for row in names if len(row[2]) > 2]
    got = linked_groups(identities.matching_customers(spark.createDataFrame(names, "customer_id long, birth_date date, name string")))
    links = [(a, b) for a, d, n in names for b, e, m in names if a < b and d == e and edits(n, m) <= 2]
    wanted = groups_of({i for link in links for i in link}, links)
    assert len(set(wanted.values())) > 3 and dict(got.collect()) == wanted


def test_people_are_found_through_all_revisions(spark):
    customers = spark.createDataFrame(
        [(1, "C1", " Ann ", "Lee"), (1, "C1", "Ann", "Berg"), (2, "c2 ", "ANNE", "Berg"), (3, "C3", "Ann", "Lee"), (4, "C4", None, "Lee"),
         (5, "C5", "Ann", " "), (None, "C1", "Ann", "Lee"), (6, "C6", "Ann", "Lee"), (7, None, "Ann", "Lee")],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string",
    )
    day = date(1980, 5, 5)
    born = [("C1", day), ("C2", day), ("c3", day), ("C4", day), ("C5", day), ("C6", date(1900, 1, 1)), ("C1", date(1900, 1, 1)), (None, day), ("C2", None)]
    got = identities.customer_identity_groups(customers, spark.createDataFrame(born, "cid string, bdate date"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_forecasts_ignore_what_follows(spark):
    draw, first = random.Random(3), date(2020, 1, 1)
    lines = [(c, first + timedelta(draw.randrange(1827))) for c in range(200) for _ in range(1 + c % 20)] + [(None, first), (1, None), (999, first)]
    sales = spark.createDataFrame(lines, "sls_cust_id long, sls_order_dt date")
    customers = spark.createDataFrame([(c,) for c in [*range(200), None]], "cst_id long")

    def forecast(of) -> dict:
        return {(r.forecast_date, r.customer_id): r for r in retention.customer_order_forecast(of, customers, date(2025, 1, 1)).collect()}

    rows, cut = forecast(sales), date(2024, 7, 1)
    assert set(rows) == {(d, c) for d in (cut, date(2025, 1, 1)) for c, day in lines if c not in (None, 999) and day and day < d}
    assert all(r.ordered == (None if d > cut else any(c == x and day and cut <= day for x, day in lines)) for (d, c), r in rows.items())
    earlier = forecast(sales.filter(F.col("sls_order_dt") < F.lit(cut)))
    assert all(rows[k].order_probability == r.order_probability for k, r in earlier.items() if k[0] == cut)
    tested = [r for (d, _), r in rows.items() if d == cut]
    share = sum(r.ordered for r in tested) / len(tested)
    assert sum((r.order_probability - r.ordered) ** 2 for r in tested) / len(tested) < share * (1 - share)
    assert forecast(sales.limit(0)) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_true_share(spark, data_root, folder):
    tested = jobs.customer_order_forecast(spark, f"{data_root}/{folder}").filter("ordered IS NOT NULL")
    error = F.avg(F.pow(F.col("order_probability") - F.col("ordered").cast("int"), F.lit(2)))
    row = tested.agg(error.alias("error"), F.avg(F.col("ordered").cast("int")).alias("share")).first()
    assert row.error < row.share * (1 - row.share)
