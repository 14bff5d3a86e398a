"""Similar customers against a comparison of all names."""

import random
import re

import pytest

from shopwright import schemas
from shopwright.plans import matching


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_no_pair_is_missed(spark, max_edits):
    # Invented names around the length where the way of searching changes, with random errors.
    random.seed(max_edits)
    people = [("Ann", "US"), (" ann ", "US"), ("Anna", "US"), ("Ann", "UK"), ("", "US"), ("É", "US"), ("An\t n", "US")]
    for size in (3, 9, 16, 17, 18, 19, 20, 21, 22, 23, 60):
        base = "".join(random.choices("abcdé ", k=size))
        for errors in (0, 1, 2, 3, 4):
            name = list(base)
            for _ in range(errors):
                at = random.randrange(len(name) + 1)
                name[at:at + random.randrange(2)] = random.choice(["", "x", "é"])
            people.append(("".join(name).upper(), "US"))
    rows = [(f"C{i:03}", name, None, country, None) for i, (name, country) in enumerate(people)]
    rows.append((None, "Ann", None, "US", None))
    got = {r.customer_id: (r.similar_id, r.edits) for r in matching.similar_customers(
        spark.createDataFrame(rows, schemas.DIM_CUSTOMERS), max_edits).collect()}
    names = {r[0]: (re.sub(r"\s+", " ", r[1].strip().lower()), r[3]) for r in rows if r[0]}
    want = {}
    for one, (name, country) in names.items():
        near = [(distance(name, other), two) for two, (other, theirs) in names.items()
                if two != one and theirs == country and abs(len(name) - len(other)) <= max_edits]
        if near and min(near)[0] <= max_edits:
            want[one] = min(near)[::-1]
    assert got == want and len(want) > 20


def test_texts_left_by_deletions_are_never_broadcast(spark):
    # A few names, whose own size is far below what Spark would send to every task.
    rows = [(f"C{i}", f"Name {i}", None, "US", None) for i in range(5)]
    plan = matching.similar_customers(spark.createDataFrame(rows, schemas.DIM_CUSTOMERS))
    joins = re.findall(r"(\w+Join) \[[^\]]*\bkey#", plan._jdf.queryExecution().executedPlan().toString())
    assert joins and set(joins) == {"SortMergeJoin"}
