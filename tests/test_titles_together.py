"""Titles rented together, against a count of every pair in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from starforge.plans import reports
from starforge.warehouse.store import Star


@pytest.mark.parametrize("per_block", [3, 500])
def test_every_pair_counts_once_however_titles_are_dealt(spark, monkeypatch, per_block):
    monkeypatch.setattr(reports, "TITLES_PER_BLOCK", per_block)
    rng = random.Random(3)
    films = {key: f"Film {key % 25}" for key in range(30)}  # some titles have two entries
    fact = [(rng.randrange(30), customer) for customer in range(12) for _ in range(rng.choice([0, 1, 6, 60]))]
    star = Star({"dim_film": spark.createDataFrame(list(films.items()), "film_key long, film_title string"),
                 "fact_revenue": spark.createDataFrame(fact, "film_key long, customer_key long")}, {"dim_film": 30})
    customers = defaultdict(set)
    for film, customer in fact:
        customers[films[film]].add(customer)
    expected = Counter()
    for one, its in customers.items():
        shared = sorted((-len(its & others), other) for other, others in customers.items() if other != one and its & others)
        for place, (n, other) in enumerate(shared[:4], 1):
            expected[one, other, place, -n, len(its)] += 1
    assert expected and Counter(map(tuple, reports.film_titles_rented_together(star, 4).collect())) == expected
