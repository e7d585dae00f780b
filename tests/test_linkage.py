"""Linking customers without a key, on people made up for the test."""

from __future__ import annotations

import random

from pedalytics.plans.linkage import _details, likely_pairs, link_customers, random_pairs
from pedalytics.schemas import RAW_CUSTOMERS

COLUMNS = [f.name for f in RAW_CUSTOMERS.fields]


def person(rng: random.Random, key: int) -> dict:
    name = lambda: "".join(rng.choice(["ba", "ro", "mi", "ten", "sol", "ka"]) for _ in range(rng.randint(2, 4))).title()
    return {
        "CustomerKey": key, "Prefix": rng.choice(["MR.", "MS.", None]), "FirstName": name(), "LastName": name(),
        "BirthDate": f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1940, 2000)}", "MaritalStatus": rng.choice("MS"),
        "Gender": rng.choice("MF"), "EmailAddress": f"p{key}@example.org", "AnnualIncome": f"${rng.randint(1, 15)}0,000",
        "TotalChildren": rng.randint(0, 5), "EducationLevel": rng.choice(["A", "B", "C"]), "Occupation": rng.choice(["D", "E", "F"]),
        "HomeOwner": rng.choice("YN"),
    }


def test_people_are_found_and_strangers_are_not(spark):
    rng = random.Random(8)
    people = [person(rng, k) for k in range(800)]
    records, want = [], {}
    for p in people[:400]:
        spoilt = dict(p, EmailAddress="none@example.org")
        change = rng.randrange(4)
        if change == 0:
            spoilt |= {"FirstName": p["LastName"].upper(), "LastName": p["FirstName"]}
        elif change == 1:
            spoilt["LastName"] = p["LastName"][:-1] + " "
        elif change == 2:
            spoilt |= {"BirthDate": "unknown", "EmailAddress": p["EmailAddress"].upper()}
        records.append(dict(spoilt, CustomerKey=10_000 + p["CustomerKey"]))
        want[10_000 + p["CustomerKey"]] = p["CustomerKey"]
    records += [person(rng, k) | {"EmailAddress": None} for k in range(20_000, 20_200)]
    records.append(dict.fromkeys(COLUMNS) | {"CustomerKey": 30_000})
    frame = lambda rows: spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], RAW_CUSTOMERS)
    placeholder = [dict(person(rng, k), EmailAddress="none@example.org") for k in range(900, 1100)]
    customers = frame(people + placeholder)
    found = link_customers(frame(records).withColumnRenamed("CustomerKey", "record_key"), customers).collect()
    assert len(found) == len(records)
    got = {r.record_key: r.matched_key for r in found if r.matched_key is not None}
    right = sum(want.get(k) == v for k, v in got.items())
    assert right >= 0.97 * len(want) and right >= 0.97 * len(got)
    assert all((r.matched_key is None) == (r.probability is None) and (r.probability or 0.5) >= 0.5 for r in found)


def test_empty_lists(spark):
    none = spark.createDataFrame([], RAW_CUSTOMERS)
    one = spark.createDataFrame([tuple(person(random.Random(1), 5)[c] for c in COLUMNS)], RAW_CUSTOMERS)
    assert link_customers(none.withColumnRenamed("CustomerKey", "record_key"), one).isEmpty()
    assert [tuple(r) for r in link_customers(one.withColumnRenamed("CustomerKey", "record_key"), none).collect()] == [(5, None, None)]


def test_lists_are_never_broadcast(spark):
    people = spark.createDataFrame([tuple(person(random.Random(k), k)[c] for c in COLUMNS) for k in range(9)], RAW_CUSTOMERS)
    left = _details(people.withColumnRenamed("CustomerKey", "record_key"), "record_key").withColumnRenamed("d", "a").limit(5)
    right = _details(people, "CustomerKey").withColumnRenamed("d", "b").limit(5)  # so few rows would be broadcast
    for pairs in (random_pairs(left, right, 9), likely_pairs(left, right, 100)):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
