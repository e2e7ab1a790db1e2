"""Product jobs against plain SQL, a dense solver and hand-made reviews."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from stargaze.operators import product_days, rating_levels, reviewers
from stargaze.plans import products
from stargaze.schema import review_schema
from tests.conftest import assert_same_rows, duck

FOLDERS = ["small_dir", "medium_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["rating_history_features", "product_rating_shifts", "review_bursts"])
def test_job_matches_expected_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = duck(tables_dir).execute(getattr(products, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(getattr(products, name)(spark, tables_dir), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reviewer_counts_are_close_and_exact_when_small(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = {row[:2]: row[2:] for row in duck(tables_dir).execute(products.ACTIVE_PRODUCT_REVIEWERS_SQL).fetchall()}
    found = {tuple(row)[:2]: tuple(row)[2:] for row in products.active_product_reviewers(spark, tables_dir).collect()}
    assert found.keys() == expected.keys()
    for key, numbers in expected.items():
        for got, exact in zip(found[key], numbers, strict=True):
            assert got == exact if exact < 20 else abs(got - exact) <= 0.05 * exact


def made_up(spark, rows):
    """Landed reviews from (review_id, product, customer, stars, date) tuples."""
    day = dt.datetime(2020, 1, 1)
    filled = [
        {
            "review_id": r[0], "product_id": r[1], "customer_id": r[2], "star_rating": r[3], "review_date": r[4],
            "review_body": "made up", "source_file": "a.tsv", "landed_at": day,
        }
        for r in rows
    ]
    return spark.createDataFrame([tuple(row.get(f.name) for f in review_schema()) for row in filled], review_schema())


def test_stored_sketches_answer_other_spans(spark):
    rows = [(f"R{m}{c}", "P", c, 5, f"2019-0{m}-10") for m in (1, 2, 3) for c in range(m * 10, m * 10 + 15)]
    monthly = reviewers.monthly_reviewers(made_up(spark, rows))
    count = lambda first, last: reviewers.reviewers_between(monthly, first, last).first()["reviewers"]
    assert (count("2019-01-01", "2019-02-01"), count("2019-02-01", "2019-03-01"), count("2019-03-01", "2019-03-01")) == (25, 25, 15)


def effects_by_solver(rows):
    """Adjusted rating per product from the full system of equations."""
    places, people = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = sum(r[2] for r in rows) / len(rows)
    design = np.zeros((len(rows), len(places) + len(people)))
    for k, (place, person, _) in enumerate(rows):
        design[k, places.index(place)] = design[k, len(places) + people.index(person)] = 1
    stars = np.array([r[2] for r in rows]) - mean
    solved = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ stars)
    return {place: mean + solved[k] for k, place in enumerate(places)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_adjusted_ratings_solve_the_equations(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    latest = f"""SELECT product_id, customer_id, star_rating FROM ({products._one_delivery("DESC")})
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL"""
    rows = duck(tables_dir).execute(latest).fetchall()
    expected = effects_by_solver(rows)
    found = {row["product_id"]: row for row in products.adjusted_product_ratings(spark, tables_dir).collect()}
    assert found.keys() == expected.keys()
    for product, row in found.items():
        own = [r[2] for r in rows if r[0] == product]
        assert row["reviews"] == len(own) and row["mean_rating"] == pytest.approx(sum(own) / len(own))
        assert row["adjusted_rating"] == pytest.approx(expected[product], rel=1e-4)


def test_harsh_reviewers_weigh_less_against_a_product(spark):
    harsh = [(f"H{k}{p}", p, k, 1, None) for k in range(5) for p in ("A", "B", "C")]
    kind = [(f"K{k}{p}", p, 100 + k, 5, None) for k in range(5) for p in ("B", "D")]
    rows = harsh + kind
    found = {r["product_id"]: r["adjusted_rating"] for r in rating_levels.adjusted_ratings(made_up(spark, rows)).collect()}
    expected = effects_by_solver([r[1:4] for r in rows])
    assert found == pytest.approx(expected, rel=1e-4)
    assert rating_levels.adjusted_ratings(made_up(spark, [])).count() == 0


def test_shifts_and_bursts_break_ties_by_date(spark):
    rows = [(f"R{k}", "P", k % 2, stars, f"2020-01-{day:02d}") for k, (day, stars) in enumerate([(1, 1), (2, 3), (3, 1)])]
    rows += [(f"B{k}", "Q", None, 4, f"2020-{month}-05") for k, month in enumerate(["01", "01", "03", "03"])]
    reviews = made_up(spark, rows)
    shift = product_days.rating_shifts(reviews).collect()
    assert [(r["product_id"], str(r["shift_date"])) for r in shift] == [("P", "2020-01-02")]
    burst = product_days.review_bursts(reviews).collect()
    assert [(r["product_id"], str(r["first_date"]), str(r["last_date"]), r["reviewers"]) for r in burst] == [("Q", "2020-01-05", "2020-01-05", 0)]
