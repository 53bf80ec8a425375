"""A hand-sized set of operational tables covering the star's edge cases.

Shared titles and names, a film in two categories, a rental paid twice, an
unpaid rental, a payment with no rental, a renter whose store is missing and
a Saturday in ISO week 53.  All names and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starforge.sources.operational import Sources
from starforge.sources.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2004, 1, 1, tzinfo=dt.timezone.utc)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _frame(spark, name, rows, columns):
    schema = SOURCE_SCHEMAS[name]
    types = {f.name: f.dataType for f in schema.fields}
    from pyspark.sql.types import StructField, StructType

    sub = StructType([StructField(c, types[c], True) for c in columns])
    return spark.createDataFrame(rows, sub)


def edge_sources(spark) -> Sources:
    d = Decimal
    frames = {
        "country": _frame(spark, "country", [(1, "Spain", T0), (2, "Chile", T0)],
                          ["country_id", "country", "last_update"]),
        "city": _frame(spark, "city", [(10, "Lugo", 1, T0), (20, "Arica", 2, T0)],
                       ["city_id", "city", "country_id", "last_update"]),
        "address": _frame(spark, "address", [(100, "1 Oak St", 10, T0), (200, "2 Elm St", 20, T0)],
                          ["address_id", "address", "city_id", "last_update"]),
        "store": _frame(spark, "store", [(1, 11, 100, T0), (2, 12, 200, T0)],
                        ["store_id", "manager_staff_id", "address_id", "last_update"]),
        "staff": _frame(spark, "staff", [(11, "Ada", "Ruiz", None, 1, 100, T0), (12, "Bo", "Lind", None, 2, 200, T0)],
                        ["staff_id", "first_name", "last_name", "email", "store_id", "address_id", "last_update"]),
        "renter": _frame(spark, "renter", [
            (1, 1, "Sam", "Gil", "sam@example.com", 100, T0),
            (2, 1, "Sam", "Gil", None, 200, T0),
            (3, 2, "Kim", None, None, 100, T0),
            (4, 9, "Lee", "Paz", None, 100, T0),
        ], ["customer_id", "store_id", "first_name", "last_name", "email", "address_id", "last_update"]),
        "category": _frame(spark, "category", [(1, "Action", T0), (2, "Drama", T0), (3, "Drama", T0)],
                           ["category_id", "name", "last_update"]),
        "film": _frame(spark, "film", [
            (1, "ALPHA", 2004, d("0.99"), 90, T0),
            (2, "BETA", 2004, d("2.99"), 100, T0),
            (3, "TWIN", 2001, d("4.99"), 80, T0),
            (4, "TWIN", 2004, d("4.99"), 120, T0),
        ], ["film_id", "title", "release_year", "rental_rate", "length", "last_update"]),
        "film_category": _frame(spark, "film_category", [(1, 1, T0), (2, 1, T0), (2, 2, T0), (3, 3, T0)],
                                ["film_id", "category_id", "last_update"]),
        "inventory": _frame(spark, "inventory", [(1, 1, 1, T0), (2, 2, 1, T0), (3, 3, 2, T0)],
                            ["inventory_id", "film_id", "store_id", "last_update"]),
        "rental": _frame(spark, "rental", [
            (1, _ts("2005-01-01 10:00:00"), 1, 1, 11, T0),
            (2, _ts("2005-01-01 23:59:59"), 1, 1, 11, T0),
            (3, _ts("2005-04-04 09:00:00"), 2, 2, 12, T0),
            (4, _ts("2005-06-14 12:00:00"), 3, 3, 12, T0),
            (5, _ts("2006-02-14 15:00:00"), 1, 1, 11, T0),
            (6, _ts("2005-06-19 18:00:00"), 1, 4, 11, T0),
        ], ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id", "last_update"]),
        "payment": _frame(spark, "payment", [
            (1, 1, 1, 11, d("1.00"), _ts("2005-01-02 10:00:00")),
            (2, 2, 1, 11, d("2.00"), _ts("2005-01-02 10:00:00")),
            (3, 2, 1, 11, d("0.50"), _ts("2005-01-05 10:00:00")),
            (4, 3, 2, 12, d("3.00"), _ts("2005-04-05 10:00:00")),
            (5, 4, 3, 12, d("5.00"), _ts("2005-06-15 10:00:00")),
            (6, 6, 4, 11, d("7.00"), _ts("2005-06-20 10:00:00")),
            (7, None, 1, 11, d("9.00"), _ts("2005-06-21 10:00:00")),
        ], ["payment_id", "rental_id", "customer_id", "staff_id", "amount", "payment_date"]),
    }
    return Sources.from_frames(frames)
