"""Key search, column matching, faulty slices, resyncing and fault series, against plain versions."""

import datetime as dt
import os
import random
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_readiness import pair, store_of

from tableparity.operators import matching, slices
from tableparity.operators.readiness import fault_history

NAN = float("nan")


def plain_keys(rows, columns):
    seen = {tuple("nan" if v != v else v for v in row) for row in rows}
    for size in range(1, len(columns) + 1):
        found = {tuple(sorted(columns[i] for i in s)) for s in combinations(range(len(columns)), size) if len({tuple(r[i] for i in s) for r in seen}) == len(seen)}
        if found:
            return found, len(rows) - len(seen)


def test_partners_add_up_to_the_most():
    r = np.random.default_rng(2)
    for shape in ((3, 4), (4, 4), (5, 3)) * 20:
        weights = np.round(r.random(shape) * (r.random(shape) < 0.7), 2)
        wide = weights if shape[0] <= shape[1] else weights.T
        most = max(sum(wide[i, c] for i, c in enumerate(p)) for p in permutations(range(wide.shape[1]), wide.shape[0]))
        found = matching.best_partners(weights)
        assert len(set(found.values())) == len(found) and abs(sum(weights[p] for p in found.items()) - most) < 1e-9
        assert all(weights[p] > 0 for p in found.items())


def test_renamed_columns_are_matched_by_content(spark):
    day = dt.date(2026, 1, 1)
    prod = spark.createDataFrame([(1, 5, "x", NAN, day), (2, 6, "y", 1.0004, None), (2, 6, "z", None, None), (3, 7, None, 2.0, day), (9, 1, "x", 1.0, day)],
                                 "id int, n int, t string, f double, d date")
    qa = spark.createDataFrame([(1, "x", 5.0, 0.0, "2026-01-01"), (2, "z", 6.0, 1.0, None), (2, "y", 6.0, 1.0, None), (3, "q", 8.0, 2.0, None), (8, "x", 5.0, 0.0, None)],
                               "id long, c1 string, c2 double, c3 float, c4 string").withColumn("c2", F.col("c2").cast("decimal(9,1)"))
    got = {(r.prod_column, r.qa_column): r.agreement for r in matching.match_columns(prod, qa, "id").collect()}
    # A date never equals a text, and shipment 3 has another number and text.
    assert got == {("N", "C2"): 2 / 3, ("T", "C1"): 2 / 3, ("F", "C3"): 1.0, ("D", None): None, (None, "C4"): None}


def test_matching_moves_each_row_once(spark):
    frame = spark.createDataFrame([(1, 5, "x"), (1, 5, "y"), (2, None, None)], "id int, n int, t string")
    *_, counts = matching._agreeing_keys(frame, frame, "id", 3)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    # The rows by key; then only numbers of keys, by pattern and by pair.
    assert plan.count("Exchange hashpartitioning(k#") == 1 and plan.count("Exchange") == 3
    assert {(r.same, r.i, r.j): r.n for r in counts.collect()} == {(True, 0, 0): 1, (True, 1, 1): 1, **{(False, i, j): 1 for i in (0, 1) for j in (0, 1)}}


def test_slices_equal_a_plain_search(spark):
    r = random.Random(3)
    rows = [(i % 60, r.choice(["it's", "b\\c", None]), r.choice([True, False, None]), r.choice([None, dt.date(2026, 1, 5), dt.date(2026, 2, 28)])) for i in range(90)]
    frame = spark.createDataFrame(rows, "id int, s string, h boolean, d date").repartition(3)
    faults = [(i, "A") for i in range(60) if any(x[0] == i and x[1] == "it's" and x[2] for x in rows)] + [(i, "B") for i in range(0, 60, 7)]
    got = {x.column_name: x for x in slices.faulty_slices(frame, spark.createDataFrame(faults, "id int, column_name string"), "id", ["s", "h", "d"]).collect()}
    month = lambda d: d and d.replace(day=1)
    conditions = [{("s", x[1]), ("h", x[2]), ("d", month(x[3]))} for x in rows]
    filters = {frozenset(c) for row in conditions for n in (1, 2) for c in combinations(sorted(row, key=str), n)}
    for name in "AB":
        bad = {i for i, c in faults if c == name}
        caught = lambda f: {x[0] for x, c in zip(rows, conditions, strict=True) if f <= c}
        score = lambda ids: len(ids & bad) / len(bad) - len(ids - bad) / (60 - len(bad))
        best = max(score(caught(f)) for f in filters)
        mine = {x.id for x in frame.where(got[name].table_filter).collect()}
        assert abs(got[name].score - best) < 1e-12 and abs(score(mine) - best) < 1e-12
        assert (got[name].differing, got[name].caught) == (len(bad), len(mine & bad))
    assert got["A"].table_filter == "s = 'it''s' AND h = true"


def test_fault_series_end_where_a_run_passes(spark):
    rows = (pair(1, "A", 1, 2) + pair(2, "A", 1, 2) + pair(3, "A", 5, 6, "x > 1") + pair(4, "A", 1, 2) + pair(5, "A", 1, 1) + pair(7, "A", 0, 3)
            + pair(5, "B", 1, 1) + [(7, "QA_DB", "T", "B", 0, None, 3)])
    store = store_of(spark, rows + rows[:2])
    interrupted = store_of(spark, [(5, "QA_DB", "T", "A", 9, None, 3)]).withColumn("total_tbl_row_count", F.lit(None).cast("long"))
    got = {tuple(r)[2:] for r in fault_history(store.unionByName(interrupted)).collect()}
    # Run 3 used another filter and doesn't count, so runs 1, 2 and 4 are one series.
    assert got == {("A", "null_count", 1, 4, 3, 5), ("A", "null_count", 7, 7, 1, None), *[("B", c, 7, 7, 1, None) for c in ("total_tbl_row_count", "distinct_values_count", "hash_agg")]}
