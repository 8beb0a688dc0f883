"""Differing keys from sketches, against plain counting."""

from collections import Counter

import numpy as np
import pytest

from tableparity.operators import difference


def found(spark, prod, qa, groups, kinds=("string", "string")):
    tables = [spark.createDataFrame([(k,) for k in side], f"`the key` {kind}") for side, kind in zip((prod, qa), kinds)]
    numbers = difference.differing_numbers(*(difference.key_sketch(t, "the key", groups) for t in tables)).cache()
    rows = difference.differing_keys(*tables, "the key", groups, numbers).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: (r.prod_rows, r.qa_rows) for r in rows}, numbers.where("number IS NULL").count()


def plain(prod, qa):
    p, q = Counter(prod), Counter(qa)
    return {k: (p[k], q[k]) for k in p | q if p[k] != q[k]}


@pytest.mark.parametrize("groups", [1, 8])
def test_differing_keys_equal_plain_counts(spark, groups):
    r = np.random.default_rng(groups)
    prod = [f"k{i}" for i in range(3000)] + ["hot"] * 2000 + [None, None, "", "twice", "twice"]
    qa = [k for k in prod if k is None or r.random() > 0.01] + ["new", "new", "k5", None]
    keys, whole_groups = found(spark, prod, qa, groups)
    assert keys == plain(prod, qa) and len(keys) > 20 and not whole_groups


def test_more_differences_than_the_sketch_can_tell_apart(spark):
    prod, qa = [f"k{i}" for i in range(1500)], [f"k{i}" for i in range(700, 2500)]
    keys, whole_groups = found(spark, prod, qa, 4)
    assert keys == plain(prod, qa) and whole_groups == 4


def test_equal_and_empty_tables_and_wider_types(spark):
    assert found(spark, [], [], 2) == ({}, 0)
    assert found(spark, ["a", "b"], ["b", "a"], 2) == ({}, 0)
    assert found(spark, ["a"], [], 2) == ({"a": (1, 0)}, 0)
    assert found(spark, [1, 2], [2, 3], 2, ("int", "long")) == ({1: (1, 0), 3: (0, 1)}, 0)
