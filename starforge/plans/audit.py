"""Star-wide integrity checks: the constraints the star's schema declares.

Parquet does not enforce primary keys, ``NOT NULL``, foreign keys or
``VARCHAR``/``DECIMAL`` limits, so these checks run on a star (staged or
live) and return their findings.  Publication refuses a star with blocking
findings.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.integrity import check_unique, out_of_range, too_long

#: Columns that must hold distinct values: (table, column, blocks publication).
#: A film title shared by several entries is reported but allowed.
UNIQUE_COLUMNS = [
    ("dim_time", "date_key", True),
    ("dim_category", "category_key", True),
    ("dim_category", "category_name", True),
    ("dim_film", "film_key", True),
    ("dim_film", "film_title", False),
    ("dim_customer", "customer_key", True),
    ("dim_store", "store_key", True),
    ("fact_revenue", "fact_id", True),
]

#: Columns declared required.
REQUIRED_COLUMNS = [(table, column) for table, column, _ in UNIQUE_COLUMNS]

#: Fact key -> dimension holding it.
FOREIGN_KEYS = [
    ("date_key", "dim_time"),
    ("category_key", "dim_category"),
    ("film_key", "dim_film"),
    ("customer_key", "dim_customer"),
    ("store_key", "dim_store"),
]

#: Declared limits: table -> [(column, rule, bound)].  Lengths are the
#: declared VARCHAR sizes; ranges follow DECIMAL(4,2), DECIMAL(10,2) and INT.
DOMAINS = {
    "dim_time": [("quarter", "too_long", 5), ("month", "too_long", 15), ("day_of_week", "too_long", 15)],
    "dim_category": [("category_name", "too_long", 50)],
    "dim_film": [("film_title", "too_long", 255), ("rental_rate", "too_large", ("-99.99", "99.99"))],
    "dim_customer": [("customer_name", "too_long", 255), ("email", "too_long", 255),
                     ("address", "too_long", 255), ("city", "too_long", 100), ("country", "too_long", 100)],
    "dim_store": [("address_name", "too_long", 255), ("city_name", "too_long", 100),
                  ("country_name", "too_long", 100), ("manager_name", "too_long", 255)],
    "fact_revenue": [("total_revenue", "too_large", ("-99999999.99", "99999999.99")),
                     ("total_rental", "too_large", (-2147483648, 2147483647))],
}


#: Required columns of each table.
REQUIRED: dict[str, list[str]] = {}
for _table, _column in REQUIRED_COLUMNS:
    REQUIRED.setdefault(_table, []).append(_column)


def column_counts(table: str, columns: list[str]) -> list[Column]:
    """What is counted while rows of ``table`` are written: rows, nulls in required columns, values beyond limits.

    Findings are named ``rule:column``.  A fact's highest id is noted as ``top_id``.
    """
    counts = [F.count(F.lit(1)).alias("n_rows")]
    counts += [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in REQUIRED.get(table, []) if c in columns]
    for column, rule, bound in DOMAINS.get(table, []):
        if column in columns:
            found = too_long(column, bound) if rule == "too_long" else out_of_range(
                column, *(F.lit(b).cast("decimal(20,2)") if isinstance(b, str) else b for b in bound))
            counts.append(found.alias(f"{rule}:{column}"))
    return counts + ([F.max("fact_id").alias("top_id")] if "fact_id" in columns else [])


def _findings(star, rules: tuple[str, ...]) -> list[tuple[str, str, str, int]]:
    """(table, column, rule, number) of the column checks, zeros included.

    Stored tables were counted when they were written; others are counted now.
    """
    found = []
    for table in REQUIRED:
        version = star.versions.get(table)
        counts = version.counts if version else star.tables[table].agg(
            *column_counts(table, star.tables[table].columns)).first().asDict()
        checks = [("not_null", c) for c in REQUIRED[table]] + [(rule, c) for c, rule, _ in DOMAINS.get(table, [])]
        found += [(table, column, rule, int(counts.get(f"{rule}:{column}") or 0))
                  for rule, column in checks if rule in rules]
    return found


def unique_key_violations(star, tables: Iterable[str] | None = None) -> DataFrame:
    """Repeated non-null values: ``table_name, column_name, value, n_rows``; of all tables or those named."""
    parts = []
    for table, column, _ in UNIQUE_COLUMNS:
        if tables is None or table in tables:
            found = check_unique(star.tables[table], [column])
            parts.append(found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                      F.col(column).cast("string").alias("value"), F.col("n_rows")))
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(star) -> DataFrame:
    """Null counts of required columns: ``table_name, column_name, n_rows`` (zeros included)."""
    rows = [(table, column, n) for table, column, _, n in _findings(star, ("not_null",))]
    return star.tables["fact_revenue"].sparkSession.createDataFrame(rows, "table_name string, column_name string, n_rows long")


def _stacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """(``column_name``, ``key``) for each of the key columns of each row."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("key")) for c in columns])).alias("s")).select("s.*")


def fact_key_findings(star) -> DataFrame:
    """Repeated fact ids and keys naming no dimension row, from one pass over the fact.

    The fact's id and keys are stacked and counted per distinct value map-side,
    so the join against the stacked dimension keys sees one row per value,
    however skewed the fact is.  Returns ``column_name``, ``value`` (of a
    repeated id, else null) and ``n_rows``, with a row of zero for each key
    column without a finding.
    """
    keys = [key for key, _ in FOREIGN_KEYS]
    per_key = (_stacked(star.tables["fact_revenue"], ["fact_id", *keys]).filter(F.col("key").isNotNull())
               .groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("n_rows")))
    known = reduce(DataFrame.unionByName, [_stacked(star.tables[dim], [key]) for key, dim in FOREIGN_KEYS])
    is_id = F.col("column_name") == "fact_id"
    found = (per_key.join(known.distinct().withColumn("known", F.lit(True)), ["column_name", "key"], "left")
             .filter(F.when(is_id, F.col("n_rows") > 1).otherwise(F.col("known").isNull()))
             .select("column_name", F.when(is_id, F.col("key")).alias("value"), "n_rows"))
    none = found.sparkSession.createDataFrame([(key, None, 0) for key in keys], "column_name string, value long, n_rows long")
    return found.unionByName(none).groupBy("column_name", "value").agg(F.sum("n_rows").alias("n_rows"))


def fact_orphan_keys(star) -> DataFrame:
    """Fact keys naming no dimension row: ``column_name, dimension, n_rows`` (zeros included)."""
    dimension = F.create_map(*[F.lit(x) for pair in FOREIGN_KEYS for x in pair])
    return (fact_key_findings(star).filter("column_name != 'fact_id'")
            .select("column_name", dimension[F.col("column_name")].alias("dimension"), "n_rows"))


def domain_violations(star) -> DataFrame:
    """Values beyond declared limits: ``table_name, column_name, rule, n_rows`` (zeros included)."""
    return star.tables["fact_revenue"].sparkSession.createDataFrame(
        _findings(star, ("too_long", "too_large")), "table_name string, column_name string, rule string, n_rows long")


def integrity_audit(star) -> DataFrame:
    """All findings in one result: ``check, table_name, column_name, detail, n_rows``.

    Nulls and limits were counted when the tables were written; the fact is read once, for its keys.
    """
    spark = star.tables["fact_revenue"].sparkSession
    is_id = F.col("column_name") == "fact_id"
    of_fact = fact_key_findings(star).select(
        F.when(is_id, "unique").otherwise("foreign_key").alias("check"), F.lit("fact_revenue").alias("table_name"),
        "column_name", F.col("value").cast("string").alias("detail"), "n_rows")
    of_dimensions = unique_key_violations(star, tables=star.tables.keys() - {"fact_revenue"}).select(
        F.lit("unique").alias("check"), "table_name", "column_name", F.col("value").alias("detail"), "n_rows")
    rows = [("not_null" if rule == "not_null" else "domain", table, column, None if rule == "not_null" else rule, n)
            for table, column, rule, n in _findings(star, ("not_null", "too_long", "too_large"))]
    noted = spark.createDataFrame(rows, "check string, table_name string, column_name string, detail string, n_rows long")
    return of_dimensions.unionByName(of_fact).unionByName(noted)


def blocking_findings(star) -> DataFrame:
    """Findings that forbid publication, counted per table: ``table_name, n_findings``.

    Uniqueness counts violating values, a shared film title excepted; the other
    checks contribute their counts.
    """
    allowed = (F.col("check") == "unique") & F.concat_ws(".", "table_name", "column_name").isin(
        [f"{table}.{column}" for table, column, blocks in UNIQUE_COLUMNS if not blocks])
    return (integrity_audit(star).groupBy("table_name")
            .agg(F.sum(F.when(allowed, 0).when(F.col("check") == "unique", 1).otherwise(F.col("n_rows")))
                 .alias("n_findings")))
