"""Revenue fact builds at a chosen grain.

A fact row aggregates *combinations*: a rental (its latest version), one of
its payments, the rented copy's film, one category of that film, and one
film-dimension entry sharing the film's title.  ``total_rental`` counts the
combinations and ``total_revenue`` sums the payment amounts over them, so a
rental paid twice counts twice and a film in two categories counts in each.
Unpaid rentals, payments without a rental and broken references drop.

Plan shape (the large inputs are the rental and payment extracts):

* rental versions are reduced with a partial aggregate on ``rental_id``;
  payments are shuffled once on ``rental_id`` and reduced to one row per
  rental (count and sum of distinct payments), so the two sides meet
  co-partitioned, without another exchange;
* customer and staff lookups are joins against bounded, broadcast tables
  when their counts allow, else shuffled joins that adaptive execution
  splits when a key (a bulk customer) is skewed;
* copy, film, category and title entry are resolved together through the
  stored copy bridge, the only join that multiplies rows, which runs after
  the filtering joins; the final ``groupBy`` combines map-side before its
  shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import date_key
from starforge.operators.joins import bounded_broadcast
from starforge.operators.keys import assign_surrogate_keys, lookup_keys
from starforge.sources.operational import Sources, latest_rentals, payments_per_rental

#: Dimension keys of each grain, in stored order.
GRAINS: dict[str, list[str]] = {
    "film": ["date_key", "category_key", "film_key"],
    "customer": ["date_key", "category_key", "film_key", "customer_key"],
    "store": ["date_key", "category_key", "film_key", "customer_key", "store_key"],
    "staff": ["date_key", "category_key", "film_key", "customer_key", "store_key", "staff_key"],
}

MEASURES = ["total_rental", "total_revenue"]
REVENUE_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class Dimensions:
    """Keyed dimension tables (stored or freshly built) with optional row counts."""

    dim_time: DataFrame | None = None
    dim_category: DataFrame | None = None
    dim_film: DataFrame | None = None
    dim_customer: DataFrame | None = None
    dim_store: DataFrame | None = None
    dim_staff: DataFrame | None = None
    copy_bridge: DataFrame | None = None
    staff_stores: DataFrame | None = None
    counts: dict | None = None

    def rows(self, name: str) -> int | None:
        return (self.counts or {}).get(name)


def paid_rentals(src: Sources) -> DataFrame:
    """Latest rental versions joined to their distinct payments (one row per rental)."""
    rentals = latest_rentals(src.rental, ["rental_date", "inventory_id", "customer_id", "staff_id"]).select(
        "rental_id", "rental_date", "inventory_id", "customer_id", "staff_id")
    return rentals.join(payments_per_rental(src.payment), "rental_id", "inner")


def film_bridge(src: Sources, dims: Dimensions) -> DataFrame:
    """film_id -> (category_key, film_key) for every category and title entry of a film.

    Category names are looked up exactly in the category dimension (equal
    names under two ids share one key) and titles exactly in the film
    dimension, so a title held by k entries yields k rows.  The bridge is
    sized by the catalogue, never by the rentals.
    """
    categories = bounded_broadcast(
        src.category.select("category_id", F.col("name").alias("category_name"))
        .join(bounded_broadcast(dims.dim_category.select("category_name", "category_key"),
                                known_rows=dims.rows("dim_category")), "category_name", "inner")
        .select("category_id", "category_key"), count=True)
    film_categories = (src.film_category.select("film_id", "category_id")
                       .join(categories, "category_id", "inner")
                       .select("film_id", "category_key"))
    entries = bounded_broadcast(dims.dim_film.select("film_title", "film_key"), known_rows=dims.rows("dim_film"))
    films = (src.film.select("film_id", F.col("title").alias("film_title"))
             .join(entries, "film_title", "inner")
             .select("film_id", "film_key"))
    return films.join(film_categories, "film_id", "inner")


def copy_bridge(src: Sources, dims: Dimensions) -> DataFrame:
    """inventory_id -> (category_key, film_key): the film bridge attached to each copy.

    Sized by the catalogue (copies x categories x title entries), never by
    the rentals.  Resolving a rental's copy, film, categories and title
    entries through this one table costs a single join of the rental stream
    (one shuffle on ``inventory_id`` when it is too large to broadcast)
    instead of one join for the copy and another for the film.
    """
    bridge = bounded_broadcast(film_bridge(src, dims), count=True)
    return (src.inventory.select("inventory_id", "film_id")
            .join(bridge, "film_id", "inner")
            .select("inventory_id", "category_key", "film_key"))


def staff_stores(src: Sources, dims: Dimensions) -> DataFrame:
    """staff_id -> store_key: the store that each staff member's rentals count for."""
    return lookup_keys(src.staff.select("staff_id", "store_id"), dims.dim_store, {"store_id": "store_id"}, ["store_key"],
                       known_rows=dims.rows("dim_store")).select("staff_id", "store_key")


def fact_combinations(src: Sources, dims: Dimensions, grain: str = "store") -> DataFrame:
    """The per-rental rows of a fact before its final aggregation.

    Columns: the grain's keys, ``n_payments`` and ``amount`` (per rental and
    bridge row).  Exposed so incremental loads can aggregate a subset.
    """
    keys = GRAINS[grain]
    rows = paid_rentals(src).withColumn("date_key", date_key(F.to_date("rental_date")))
    if "customer_key" in keys:
        rows = lookup_keys(rows, dims.dim_customer, {"customer_id": "customer_id"}, ["customer_key"],
                           known_rows=dims.rows("dim_customer"))
    if "store_key" in keys:
        of_staff = dims.staff_stores if dims.staff_stores is not None else staff_stores(src, dims)
        rows = lookup_keys(rows, of_staff, {"staff_id": "staff_id"}, ["store_key"], known_rows=dims.rows("staff_stores"),
                           count=True)
    if "staff_key" in keys:
        rows = lookup_keys(rows, dims.dim_staff, {"staff_id": "staff_id"}, ["staff_key"],
                           known_rows=dims.rows("dim_staff"))
    if dims.copy_bridge is not None:
        bridge = bounded_broadcast(dims.copy_bridge.select("inventory_id", "category_key", "film_key"),
                                   known_rows=dims.rows("copy_bridge"))
    else:
        bridge = bounded_broadcast(copy_bridge(src, dims), count=True)
    rows = rows.join(bridge, "inventory_id", "inner")
    return rows.select(*keys, "n_payments", "amount")


def aggregate_fact(combinations: DataFrame, keys: list[str]) -> DataFrame:
    """Sum combinations to one row per grain key with the two measures."""
    return combinations.groupBy(*keys).agg(
        F.sum("n_payments").cast("long").alias("total_rental"),
        F.sum("amount").cast(REVENUE_TYPE).alias("total_revenue"),
    )


def with_fact_ids(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Sort rows within partitions by their keys (date first) and number them.

    ``fact_id`` is distinct and positive.  Sorting makes each partition's
    order, and so the ids, reproducible, and clusters each file's row groups
    by ``date_key`` so date filters skip row groups by their statistics.  No
    global sort or extra shuffle is spent on density of the ids.
    """
    ordered = fact.sortWithinPartitions(*keys)
    return ordered.select((F.monotonically_increasing_id() + 1).alias("fact_id"), *keys, *MEASURES)


def build_fact(src: Sources, dims: Dimensions, grain: str = "store", dense_ids: bool = False) -> DataFrame:
    """The revenue fact at ``grain`` ('film', 'customer', 'store' or 'staff').

    ``fact_id`` is distinct; with ``dense_ids`` it is instead 1..n in the
    order of the grain keys, at the price of one range shuffle and one
    scratch write of the fact (see :func:`assign_surrogate_keys`).
    """
    keys = GRAINS[grain]
    fact = aggregate_fact(fact_combinations(src, dims, grain), keys)
    if dense_ids:
        return assign_surrogate_keys(fact, "fact_id", keys).select("fact_id", *keys, *MEASURES)
    return with_fact_ids(fact, keys)


def resolve_fact(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Replace a stored fact's surrogate keys by the dimensions' natural values.

    Output columns: full_date, category_name, film_title, release_year,
    rental_rate, length, then customer_id / store_id / staff_id when the
    fact holds those keys, then the measures.
    """
    out = fact
    cols = []
    out = out.join(bounded_broadcast(dims.dim_time.select("date_key", "full_date"),
                                     known_rows=dims.rows("dim_time")), "date_key", "inner")
    cols.append("full_date")
    out = out.join(bounded_broadcast(dims.dim_category.select("category_key", "category_name"),
                                     known_rows=dims.rows("dim_category")), "category_key", "inner")
    cols.append("category_name")
    out = out.join(bounded_broadcast(
        dims.dim_film.select("film_key", "film_title", "release_year", "rental_rate", "length"),
        known_rows=dims.rows("dim_film")), "film_key", "inner")
    cols += ["film_title", "release_year", "rental_rate", "length"]
    if "customer_key" in fact.columns and dims.dim_customer is not None:
        out = out.join(bounded_broadcast(dims.dim_customer.select("customer_key", "customer_id"),
                                         known_rows=dims.rows("dim_customer")), "customer_key", "inner")
        cols.append("customer_id")
    if "store_key" in fact.columns and dims.dim_store is not None:
        out = out.join(bounded_broadcast(dims.dim_store.select("store_key", "store_id"),
                                         known_rows=dims.rows("dim_store")), "store_key", "inner")
        cols.append("store_id")
    if "staff_key" in fact.columns and dims.dim_staff is not None:
        out = out.join(bounded_broadcast(dims.dim_staff.select("staff_key", "staff_id"),
                                         known_rows=dims.rows("dim_staff")), "staff_key", "inner")
        cols.append("staff_id")
    return out.select(*cols, *MEASURES)
