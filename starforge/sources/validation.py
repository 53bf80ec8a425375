"""Validation of the operational extracts on arrival, with a quarantine.

Rules, each counted over the raw rows as read:

* ``null``     -- a column the source declares required is null;
* ``repeat``   -- a row identical to an earlier row (the extra copies);
* ``versions`` -- a rental or payment key held by more than one distinct row
  (expected for the rental change extract; reported, not set aside);
* ``orphan``   -- a non-null reference that finds no row in its target.

Each table is reduced to its distinct rows, which are tagged once with all the
rules they break.  The tagged rows go to a quarantine table, and the counts
come from there; the clean sources are everything else, unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.operational import Sources
from starforge.sources.schemas import PRIMARY_KEYS, REFERENCES, REQUIRED_COLUMNS, SOURCE_SCHEMAS

VERSIONED = ("rental", "payment")
FINDINGS_SCHEMA = "table_name string, column_name string, rule string, n_rows bigint"


def _copies(df: DataFrame) -> DataFrame:
    """Per distinct row, how many times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def tagged_rows(src: Sources, table: str) -> DataFrame:
    """The distinct rows of ``table`` with ``_copies`` and ``_broken``.

    ``_broken`` lists the rules that a row breaks, as (``_rule``, ``_column``, ``_n``)
    with the number of raw rows concerned: the extra copies of a repeated row,
    all copies otherwise.
    """
    rows, copies = _copies(src.table(table)), F.col("_copies")
    rules = [(copies > 1, "repeat", None, copies - 1)]
    rules += [(F.col(c).isNull(), "null", c, copies) for c in REQUIRED_COLUMNS.get(table, [])]
    references = [(column, target, key) for ref, column, target, key in REFERENCES if ref == table]
    for i, (column, target, key) in enumerate(references):
        found = f"_target{i}"
        keys = src.table(target).select(F.col(key).alias(found)).distinct()
        rows = rows.join(keys, F.col(column) == F.col(found), "left")
        rules.append((F.col(column).isNotNull() & F.col(found).isNull(), "orphan", column, copies))
    tags = [F.when(broken, F.struct(F.lit(rule).alias("_rule"), F.lit(column).cast("string").alias("_column"),
                                    n.alias("_n"))) for broken, rule, column, n in rules]
    return rows.select(*src.table(table).columns, "_copies",
                       F.filter(F.array(*tags), lambda tag: tag.isNotNull()).alias("_broken"))


def quarantine_rows(src: Sources, table: str) -> DataFrame:
    """Rows of ``table`` breaking a rule, one row per (raw row, rule, column), tagged.

    Repeats contribute their extra copies only; the first copy stays clean
    unless it breaks another rule.
    """
    columns = src.table(table).columns
    each = tagged_rows(src, table).select(*columns, F.explode("_broken").alias("_tag"))
    return each.select(*columns, "_tag._rule", "_tag._column",
                       F.explode(F.sequence(F.lit(1), F.col("_tag._n"))).alias("_copy")).drop("_copy")


def clean_table(src: Sources, table: str) -> DataFrame:
    """``table`` without the rows set aside: one copy per row, required values present,
    every non-null reference resolving."""
    return (tagged_rows(src, table).filter(~F.exists("_broken", lambda tag: tag["_rule"] != "repeat"))
            .select(*src.table(table).columns))


def _versions(src: Sources, table: str) -> DataFrame:
    """How many keys of ``table`` more than one distinct row holds."""
    keys = PRIMARY_KEYS[table]
    several = src.table(table).distinct().groupBy(*keys).count().filter(F.col("count") > 1)
    return several.agg(F.count("*").alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit(keys[0]).alias("column_name"), F.lit("versions").alias("rule"), "n_rows")


def validate_sources(src: Sources, quarantine_folder: str) -> tuple[DataFrame, Sources]:
    """Write broken rows to a quarantine folder; return the counts above zero and clean sources.

    The quarantine holds one Parquet table per source (``{folder}/{table}``),
    with the source's columns plus ``_rule`` and ``_column``.
    """
    folder, spark = quarantine_folder.rstrip("/"), src.rental.sparkSession
    counts = [_versions(src, table) for table in VERSIONED]
    for table in SOURCE_SCHEMAS:
        quarantine_rows(src, table).write.mode("errorifexists").parquet(f"{folder}/{table}")
        counts.append(spark.read.parquet(f"{folder}/{table}").groupBy("_column", "_rule").count().select(
            F.lit(table).alias("table_name"), F.col("_column").alias("column_name"), F.col("_rule").alias("rule"),
            F.col("count").alias("n_rows")))
    # A few dozen rows at most: one per table, column and rule.
    counted = reduce(DataFrame.unionByName, counts).filter("n_rows > 0").collect()
    clean = Sources(**{table: clean_table(src, table) for table in SOURCE_SCHEMAS})
    return spark.createDataFrame(counted, FINDINGS_SCHEMA), clean
