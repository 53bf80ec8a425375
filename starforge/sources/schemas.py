"""Declared schemas of the twelve operational tables.

The warehouse load reads each table with its declared schema instead of
inferring one, so that a drifting extract fails loudly at the scan and every
job sees the same types.  Identifiers are ``bigint``; business times are
wall-clock ``timestamp_ntz``; ``last_update`` is a UTC instant.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


ID = LongType()
TEXT = StringType()
WALL = TimestampNTZType()
INSTANT = TimestampType()

COUNTRY = _schema(("country_id", ID, False), ("country", TEXT, False), ("last_update", INSTANT, True))

CITY = _schema(("city_id", ID, False), ("city", TEXT, False), ("country_id", ID, False),
               ("last_update", INSTANT, True))

CATEGORY = _schema(("category_id", ID, False), ("name", TEXT, False), ("last_update", INSTANT, True))

ADDRESS = _schema(("address_id", ID, False), ("address", TEXT, True), ("address2", TEXT, True),
                  ("district", TEXT, True), ("city_id", ID, False), ("postal_code", TEXT, True),
                  ("phone", TEXT, True), ("last_update", INSTANT, True))

STORE = _schema(("store_id", ID, False), ("manager_staff_id", ID, False), ("address_id", ID, False),
                ("last_update", INSTANT, True))

STAFF = _schema(("staff_id", ID, False), ("first_name", TEXT, False), ("last_name", TEXT, False),
                ("address_id", ID, False), ("email", TEXT, True), ("store_id", ID, False),
                ("active", BooleanType(), True), ("username", TEXT, True), ("last_update", INSTANT, True))

RENTER = _schema(("customer_id", ID, False), ("store_id", ID, False), ("first_name", TEXT, True),
                 ("last_name", TEXT, True), ("email", TEXT, True), ("address_id", ID, False),
                 ("active", BooleanType(), True), ("create_date", WALL, True), ("last_update", INSTANT, True))

FILM = _schema(("film_id", ID, False), ("title", TEXT, False), ("description", TEXT, True),
               ("release_year", IntegerType(), True), ("rental_duration", IntegerType(), True),
               ("rental_rate", DecimalType(4, 2), False), ("length", IntegerType(), True),
               ("replacement_cost", DecimalType(5, 2), True), ("rating", TEXT, True),
               ("special_features", ArrayType(TEXT), True), ("last_update", INSTANT, True))

FILM_CATEGORY = _schema(("film_id", ID, False), ("category_id", ID, False), ("last_update", INSTANT, True))

INVENTORY = _schema(("inventory_id", ID, False), ("film_id", ID, False), ("store_id", ID, False),
                    ("last_update", INSTANT, True))

RENTAL = _schema(("rental_id", ID, False), ("rental_date", WALL, False), ("inventory_id", ID, False),
                 ("customer_id", ID, False), ("staff_id", ID, False), ("return_date", WALL, True),
                 ("last_update", INSTANT, False))

PAYMENT = _schema(("payment_id", ID, False), ("customer_id", ID, False), ("staff_id", ID, False),
                  ("rental_id", ID, True), ("amount", DecimalType(5, 2), False),
                  ("payment_date", WALL, False), ("last_update", INSTANT, True))

#: Table name -> declared schema, in load order.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "country": COUNTRY,
    "city": CITY,
    "category": CATEGORY,
    "address": ADDRESS,
    "store": STORE,
    "staff": STAFF,
    "renter": RENTER,
    "film": FILM,
    "film_category": FILM_CATEGORY,
    "inventory": INVENTORY,
    "rental": RENTAL,
    "payment": PAYMENT,
}

#: Columns each source must fill, checked on arrival.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "country": ["country_id", "country"],
    "city": ["city_id", "city", "country_id"],
    "category": ["category_id", "name"],
    "address": ["address_id", "city_id"],
    "store": ["store_id", "manager_staff_id", "address_id"],
    "staff": ["staff_id", "first_name", "last_name", "address_id", "store_id"],
    "renter": ["customer_id", "store_id", "address_id"],
    "film": ["film_id", "title", "rental_rate", "rental_duration", "replacement_cost"],
    "film_category": ["film_id", "category_id"],
    "inventory": ["inventory_id", "film_id", "store_id"],
    "rental": ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id"],
    "payment": ["payment_id", "customer_id", "staff_id", "amount", "payment_date"],
}

#: References between sources: (table, column, target table, target key).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("renter", "store_id", "store", "store_id"),
    ("renter", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("staff", "store_id", "store", "store_id"),
    ("staff", "address_id", "address", "address_id"),
    ("address", "city_id", "city", "city_id"),
    ("city", "country_id", "country", "country_id"),
]

#: Primary key of each source (the key whose versions are tracked).
PRIMARY_KEYS: dict[str, list[str]] = {
    "country": ["country_id"],
    "city": ["city_id"],
    "category": ["category_id"],
    "address": ["address_id"],
    "store": ["store_id"],
    "staff": ["staff_id"],
    "renter": ["customer_id"],
    "film": ["film_id"],
    "film_category": ["film_id", "category_id"],
    "inventory": ["inventory_id"],
    "rental": ["rental_id"],
    "payment": ["payment_id"],
}
