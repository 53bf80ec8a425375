"""Erasing customers' personal data for good.

A customer's row and keys stay, so every figure does; name, e-mail and street
address go.  The warehouse remembers erased customers by their id alone and
leaves their data out of every later load, even if the sources still hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.warehouse.store import Warehouse

PERSONAL = ("customer_name", "email", "address")

#: The ids of erased customers.
ERASED = "erased_customers"


def without_erased(wh: Warehouse, customers: DataFrame, erased: DataFrame | None = None) -> DataFrame:
    """``customers`` with the personal columns null for erased ones."""
    if erased is None:
        version = wh.live_versions().get(ERASED)
        if version is None:
            return customers
        erased = wh.read(version)
    marked = customers.join(erased.withColumn("erased", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                           for c in customers.columns])


def erase_customers(wh: Warehouse, customer_ids: DataFrame) -> None:
    """Erase the customers with the ids in ``customer_ids`` (column ``customer_id``) from the stored star.

    Unknown ids are remembered too, in case a later load brings them.  The old
    customer table goes with its files, whichever session wrote it, and so do
    tables that wait for a publication.
    """
    wh.finish()
    live = wh.live_versions()
    ids = customer_ids.select(F.col("customer_id").cast("long").alias("customer_id")).dropna()
    if ERASED in live:
        ids = ids.union(wh.read(live[ERASED]))
    erased = wh.write_table(ERASED, ids.distinct())
    customers = without_erased(wh, wh.read(live["dim_customer"]), wh.read(erased))
    wh.commit({ERASED: erased, "dim_customer": wh.write_table("dim_customer", customers)}, erase=True)
