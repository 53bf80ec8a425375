"""Dimension builds: calendar, category, film, customer, store and staff.

Each build is a declarative plan over the operational sources.  Lookup
tables of bounded size (countries, cities, stores, staff) are broadcast:
single small scans by the planner's own size check, and joined lookups (whose
size the planner overestimates) after a row count within the bound.  The
tables that grow with the business (renters, addresses, films) are joined by
key and left to the planner.  Dimensions with
a generated key end with :func:`assign_surrogate_keys`, numbering rows in
natural-key order.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import calendar_columns
from starforge.functions.text import full_name
from starforge.operators.joins import bounded_broadcast
from starforge.operators.keys import assign_surrogate_keys
from starforge.sources.operational import Sources

#: Natural key (and numbering order) of each keyed dimension.
NATURAL_KEYS: dict[str, list[str]] = {
    "dim_time": ["full_date"],
    "dim_category": ["category_name"],
    "dim_film": ["film_title", "release_year", "rental_rate", "length"],
    "dim_customer": ["customer_id"],
    "dim_store": ["store_id"],
    "dim_staff": ["staff_id"],
}

#: Surrogate key column of each dimension.
KEY_COLUMNS: dict[str, str] = {
    "dim_time": "date_key",
    "dim_category": "category_key",
    "dim_film": "film_key",
    "dim_customer": "customer_key",
    "dim_store": "store_key",
    "dim_staff": "staff_key",
}


# ---------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------

def calendar_dates(events: DataFrame, ts_column: str) -> DataFrame:
    """Distinct calendar dates of a wall-clock timestamp column.

    Dates are de-duplicated before any formatting, so the shuffle carries at
    most one row per date per task.
    """
    return (events.select(F.to_date(F.col(ts_column)).alias("full_date"))
            .filter(F.col("full_date").isNotNull()).distinct())


def dim_time(events: DataFrame, ts_column: str = "rental_date") -> DataFrame:
    """Calendar dimension: one row per date present in ``ts_column``.

    The key is the date as yyyymmdd; no gaps are filled and no day is a
    holiday until :func:`mark_holidays` runs.
    """
    dates = calendar_dates(events, ts_column)
    return dates.select(*calendar_columns(F.col("full_date")))


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def mark_holidays(calendar: DataFrame, ranges: Iterable[tuple]) -> DataFrame:
    """Set ``is_holiday`` on dates inside any inclusive (start, end) range.

    Earlier marks are kept, dates the calendar lacks are not added, and
    overlapping or repeated ranges act as one, so marking twice changes
    nothing.  The ranges become one predicate, without a join.
    """
    marked = F.coalesce(F.col("is_holiday"), F.lit(False))
    for start, end in sorted({(_as_date(s), _as_date(e)) for s, e in ranges}):
        marked = marked | F.coalesce(F.col("full_date").between(F.lit(start), F.lit(end)), F.lit(False))
    return calendar.withColumn("is_holiday", marked)


# ---------------------------------------------------------------------------
# Category and film
# ---------------------------------------------------------------------------

def category_names(category: DataFrame) -> DataFrame:
    """Distinct category names, compared exactly (case, spaces, accents count)."""
    return category.select(F.col("name").alias("category_name")).distinct()


def dim_category(src: Sources) -> DataFrame:
    """Category dimension: one keyed row per distinct name."""
    return assign_surrogate_keys(category_names(src.category), "category_key", NATURAL_KEYS["dim_category"])


def film_entries(film: DataFrame) -> DataFrame:
    """Distinct (title, release year, rental rate, length); the source id is dropped."""
    return film.select(
        F.col("title").alias("film_title"),
        F.col("release_year").cast("int").alias("release_year"),
        F.col("rental_rate").cast("decimal(4,2)").alias("rental_rate"),
        F.col("length").cast("int").alias("length"),
    ).distinct()


def dim_film(src: Sources) -> DataFrame:
    """Film dimension: one keyed row per distinct catalogue entry."""
    return assign_surrogate_keys(film_entries(src.film), "film_key", NATURAL_KEYS["dim_film"])


# ---------------------------------------------------------------------------
# Places and people
# ---------------------------------------------------------------------------

def located_addresses(src: Sources) -> DataFrame:
    """Addresses with their city and country names; broken chains drop.

    Cities and countries are reference lists of bounded size; the joined
    city list is broadcast after a row count, so the address table is never
    shuffled here.
    """
    countries = src.country.select("country_id", "country")
    cities = bounded_broadcast(
        src.city.select("city_id", "city", "country_id").join(countries, "country_id", "inner")
        .select("city_id", "city", "country"), count=True)
    return (src.address.select("address_id", "address", "city_id")
            .join(cities, "city_id", "inner")
            .select("address_id", "address", "city", "country"))


def customer_rows(src: Sources) -> DataFrame:
    """Renters whose store exists and whose address chain resolves, flattened.

    The store test is a semi-join: it filters and can never multiply a renter.
    """
    stores = src.store.select("store_id")
    renters = src.renter.join(stores, "store_id", "left_semi")
    return (renters.join(located_addresses(src), "address_id", "inner")
            .select(
                F.col("customer_id"),
                full_name("first_name", "last_name").alias("customer_name"),
                F.col("email"),
                F.col("address"),
                F.col("city"),
                F.col("country"),
            ))


def dim_customer(src: Sources) -> DataFrame:
    """Customer dimension keyed in ``customer_id`` order."""
    return assign_surrogate_keys(customer_rows(src), "customer_key", NATURAL_KEYS["dim_customer"])


def store_rows(src: Sources) -> DataFrame:
    """Stores with address, city, country and manager name; broken chains drop."""
    managers = src.staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        full_name("first_name", "last_name").alias("manager_name"))
    stores = src.store.select("store_id", "manager_staff_id", "address_id")
    return (stores.join(located_addresses(src), "address_id", "inner")
            .join(managers, "manager_staff_id", "inner")
            .select(
                "store_id",
                F.col("address").alias("address_name"),
                F.col("city").alias("city_name"),
                F.col("country").alias("country_name"),
                "manager_name",
            ))


def dim_store(src: Sources) -> DataFrame:
    """Store dimension keyed in ``store_id`` order."""
    return assign_surrogate_keys(store_rows(src), "store_key", NATURAL_KEYS["dim_store"])


def staff_rows(src: Sources) -> DataFrame:
    """Every staff member with display name, email and store (which need not exist)."""
    return src.staff.select(
        "staff_id",
        full_name("first_name", "last_name").alias("staff_name"),
        "email",
        "store_id",
    )


def dim_staff(src: Sources) -> DataFrame:
    """Staff dimension keyed in ``staff_id`` order."""
    return assign_surrogate_keys(staff_rows(src), "staff_key", NATURAL_KEYS["dim_staff"])
