"""Declared star schema and the table operations that keep to it.

The star's schema is fixed and declared here.  Parquet stores the types but
no lengths or constraints, so the declared limits live next to the schema
and are checked by the integrity jobs (see ``starforge.plans.audit``).

* :func:`create_star`  -- create the six tables empty, with their types;
* :func:`append_rows`  -- insert a query result into named columns, casting
  to the declared types; columns not given are null;
* :func:`full_refresh` -- empty a table and reload it, keeping its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starforge.warehouse.store import FACT_COMPANIONS, TableVersion, Warehouse


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: Column types of the star's tables, in stored order.
STAR_SCHEMAS: dict[str, StructType] = {
    "dim_time": _schema(("date_key", IntegerType()), ("full_date", DateType()), ("year", IntegerType()),
                        ("quarter", StringType()), ("month", StringType()), ("month_number", IntegerType()),
                        ("week_of_year", IntegerType()), ("day_of_week", StringType()),
                        ("is_weekend", BooleanType()), ("is_holiday", BooleanType())),
    "dim_category": _schema(("category_key", LongType()), ("category_name", StringType())),
    "dim_film": _schema(("film_key", LongType()), ("film_title", StringType()), ("release_year", IntegerType()),
                        ("rental_rate", DecimalType(4, 2)), ("length", IntegerType())),
    "dim_customer": _schema(("customer_key", LongType()), ("customer_id", LongType()),
                            ("customer_name", StringType()), ("email", StringType()), ("address", StringType()),
                            ("city", StringType()), ("country", StringType())),
    "dim_store": _schema(("store_key", LongType()), ("store_id", LongType()), ("address_name", StringType()),
                         ("city_name", StringType()), ("country_name", StringType()),
                         ("manager_name", StringType())),
    "fact_revenue": _schema(("fact_id", LongType()), ("date_key", IntegerType()), ("category_key", LongType()),
                            ("film_key", LongType()), ("customer_key", LongType()), ("store_key", LongType()),
                            ("total_rental", LongType()), ("total_revenue", DecimalType(18, 2))),
}


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """``df``'s columns in ``schema`` order, cast to its types; missing ones are typed nulls.

    Columns ``df`` has that the schema lacks are rejected, as an insert into
    named columns would be.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the table: {extra}")
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def declared(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` if their columns are those declared for ``table``, in order and type.

    Loads build typed rows, so a difference is a mistake in a build or a source
    and is refused rather than cast.  Tables without a declaration pass.
    """
    if table in STAR_SCHEMAS:
        found = [(f.name, f.dataType) for f in rows.schema]
        expected = [(f.name, f.dataType) for f in STAR_SCHEMAS[table]]
        if found != expected:
            wrong = sorted({str(x) for x in set(found) ^ set(expected)})
            raise TypeError(f"{table} differs from its declaration: {', '.join(wrong) or 'order of columns'}")
    return rows


def create_star(wh: Warehouse, tables: dict[str, StructType] | None = None) -> dict[str, TableVersion]:
    """Create empty, typed versions of the star's tables and publish them together."""
    tables = tables or STAR_SCHEMAS
    spark = wh.spark
    versions = {name: wh.write_table(name, spark.createDataFrame([], schema)) for name, schema in tables.items()}
    wh.commit(versions)
    return versions


def _live_table(wh: Warehouse, table: str) -> TableVersion:
    live = wh.live_versions()
    if table not in live:
        raise KeyError(f"table {table!r} is not published in {wh.root}")
    return live[table]


def _publish(wh: Warehouse, version: TableVersion) -> TableVersion:
    """Publish one table; what was derived from the fact as it was leaves with it."""
    wh.commit({version.name: version}, without=FACT_COMPANIONS if version.name == "fact_revenue" else ())
    return version


def append_rows(wh: Warehouse, table: str, rows: DataFrame) -> TableVersion:
    """Insert ``rows`` into ``table``: cast to its stored types, missing columns null.

    The table's existing files are not rewritten.
    """
    current = _live_table(wh, table)
    return _publish(wh, wh.append(current, conform_to(rows, wh.read(current).schema)))


def full_refresh(wh: Warehouse, table: str, rows: DataFrame) -> TableVersion:
    """Replace all rows of ``table`` by ``rows``, keeping its schema and column order."""
    current = _live_table(wh, table)
    return _publish(wh, wh.write_table(table, conform_to(rows, wh.read(current).schema), current.partition_by))
