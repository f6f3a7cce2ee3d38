"""Similar names, column rules and level shifts against comparing everything with everything."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.operators.star import sales_rows
from starmart.plans import levels, names, refresh
from starmart.sources.staging import load_table


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _alike(counts):
    found = []
    for (a, n), (b, m) in combinations(sorted(counts.items()), 2):
        distance = _distance(a, b)
        if distance * 5 <= max(len(a), len(b)):
            found.append((b, a, distance, m, n) if n >= m else (a, b, distance, n, m))
    return sorted(found)


def test_alike_names_match_all_pairs(spark):
    rng = random.Random(1)
    counts = {"": 2, "a": 1, "abcde": 3, "abcd": 3, "ébcde": 1, "naïve𝒳ab": 2, "naive𝒳ab": 2}
    for _ in range(60):
        name = "".join(rng.choice("ab é") for _ in range(rng.randint(3, 40)))
        for _ in range(4):
            at = rng.randrange(len(name))
            name = rng.choice([name[:at] + name[at + 1 :], name[:at] + "b" + name[at:], name[:at] + "a" + name[at + 1 :]]) or "x"
            counts[name] = rng.randint(1, 3)
    rows = spark.createDataFrame([("k", n, r) for n, r in counts.items()], "kind string, name string, rows long")
    got = names.names_alike(rows.unionAll(rows.withColumn("kind", F.lit("other")))).where("kind = 'k'").drop("kind")
    assert sorted(map(tuple, got.collect())) == _alike(counts)


def test_letter_case_and_blanks_do_not_matter(spark, small_dir):
    values = load_table(spark, small_dir, "staging_sales").select(F.lit("c").alias("kind"), F.col("ship_city").alias("value"))
    changed = values.withColumn("value", F.concat(F.lit("\t "), F.upper("value"), F.lit(" \r\n")))
    found = sorted(map(tuple, names.names_alike(names.counted_names(values)).collect()))
    assert found == sorted(map(tuple, names.names_alike(names.counted_names(changed)).collect()))
    counts = {r.name: r.rows for r in names.counted_names(values).collect()}
    assert [f[1:] for f in found] == _alike(counts)


def _rules(rows, columns):
    def misfits(given, of):
        groups = {}
        for row in rows:
            group = groups.setdefault(tuple(row[c] for c in given), {})
            value = row if of is None else row[of]
            group[value] = group.get(value, 0) + 1
        return len(rows) - sum(max(g.values()) for g in groups.values())

    found = []
    for of in [*range(len(columns)), None]:
        smallest = []
        for size in range(len(columns) + 1):
            for given in combinations([c for c in range(len(columns)) if c != of], size):
                if not any(set(s) <= set(given) for s in smallest) and misfits(given, of) <= 0.05 * len(rows):
                    smallest.append(given)
                    found.append(("*" if of is None else columns[of], ",".join(columns[c] for c in given), misfits(given, of)))
    return sorted(found)


def _cost(x, cuts, penalty):
    return sum(np.square(x[a:b] - x[a:b].mean()).sum() + penalty for a, b in pairwise(cuts))


@pytest.mark.parametrize("seed", range(6))
def test_runs_match_trying_every_split(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.integers(0, 6, 5), 3)[: 12 + seed % 3] * 10.0 + rng.random(12 + seed % 3)
    n = len(x)
    for penalty in (0.5, 20.0, 1e6):
        splits = ([0, *c, n] for k in range(n) for c in combinations(range(1, n), k))
        least = min(_cost(x, s, penalty) for s in splits if all(b - a >= 3 for a, b in pairwise(s)))
        runs = levels.steady_runs(x, penalty, shortest=3)
        assert _cost(x, [0, *[b for _, b in runs]], penalty) == pytest.approx(least, rel=1e-9)


def test_level_shifts_cover_every_day_of_every_category(spark, odd_dir):
    sales = sales_rows(load_table(spark, odd_dir, "staging_sales"))
    first, last = sales.agg(F.min("date"), F.max("date")).first()
    found = {}
    for r in levels.sales_level_shifts(sales).collect():
        found.setdefault(r.category, []).append((r.first_day, r.last_day, r.mean_sales))
    totals = {r.category: float(r.total) for r in sales.where("date is not null").groupBy("category").agg(F.sum("amount").alias("total")).collect()}
    assert set(found) == set(totals)
    for category, runs in found.items():
        runs.sort()
        assert runs[0][0] == first and runs[-1][1] == last
        assert all(b[0] - a[1] == timedelta(1) for a, b in pairwise(runs))
        assert sum(((b - a).days + 1) * m for a, b, m in runs) == pytest.approx(totals[category])
    assert levels.sales_level_shifts(sales.limit(0)).count() == 0
    one = spark.createDataFrame([("c", date(2024, 1, 1), 2.0)], "category string, date date, amount double")
    assert [tuple(r) for r in levels.sales_level_shifts(one).collect()] == [("c", date(2024, 1, 1), date(2024, 1, 1), 2.0)]


def test_a_report_does_not_change_itself(spark, odd_dir):
    report = load_table(spark, odd_dir, "staging_sales")
    assert refresh.report_changes(report, report).count() == 0
