"""Continuous daily counts over the rental and payment change streams.

Both jobs read an append-only extract as a file stream, drop re-sent rows
with a stateful ``dropDuplicates`` on the business key, attach the store of
the staff member through a stream-static left join (unknown staff give a
null store), and keep a running aggregate per day and store.  Late rows
still land on their own day: the aggregate is keyed by the business date,
not by arrival time.

Progress (processed files, de-duplication and aggregation state) lives in
the query's checkpoint folder, so a stopped query resumes where it left off
without counting anything twice.  Each micro-batch publishes the complete,
small result (one row per day and store) as a new version of a warehouse
table, so readers always see a consistent snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import RECOMMENDED_CONF
from starforge.sources.schemas import PAYMENT, RENTAL
from starforge.warehouse.store import Warehouse


def _staff_stores(staff: DataFrame) -> DataFrame:
    return staff.select("staff_id", "store_id").dropDuplicates(["staff_id"])


def rental_daily_counts(rentals: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct rentals per rental day and store of the rental's staff member.

    Works on a streaming or a batch ``rentals`` frame.
    """
    once = rentals.select("rental_id", "rental_date", "staff_id").dropDuplicates(["rental_id"])
    return (once.join(_staff_stores(staff), "staff_id", "left")
            .groupBy(F.to_date("rental_date").alias("rental_day"), F.col("store_id"))
            .agg(F.count(F.lit(1)).alias("rentals")))


def payment_daily_revenue(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Revenue and count of distinct payments per payment day and store.

    Works on a streaming or a batch ``payments`` frame.
    """
    once = payments.select("payment_id", "payment_date", "staff_id", "amount").dropDuplicates(["payment_id"])
    return (once.join(_staff_stores(staff), "staff_id", "left")
            .groupBy(F.to_date("payment_date").alias("payment_day"), F.col("store_id"))
            .agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("payments")))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

_KINDS = {
    "rental": (RENTAL, rental_daily_counts, "rental_daily_counts"),
    "payment": (PAYMENT, payment_daily_revenue, "payment_daily_revenue"),
}


def read_stream(spark: SparkSession, path: str, kind: str, files_per_trigger: int = 64) -> DataFrame:
    """An append-only file stream of ``kind`` ('rental' or 'payment') rows, oldest files first.

    ``files_per_trigger`` bounds each micro-batch, so a backlog of many files
    is worked off in batches of bounded size rather than all at once.
    """
    schema = _KINDS[kind][0]
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(path))


def run_daily_stream(spark: SparkSession, kind: str, stream_path: str, staff: DataFrame,
                     warehouse_root: str, checkpoint_location: str) -> DataFrame:
    """Run the ``kind`` stream over all data available now and return the published table.

    Re-running with the same ``checkpoint_location`` resumes from the saved
    progress: files already processed are skipped and state is restored.
    """
    _, build, table = _KINDS[kind]
    wh = Warehouse(spark, warehouse_root)
    # One key per rental or payment ever seen is kept: on disk, not on the executors' heaps.
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    result = build(read_stream(spark, stream_path, kind), staff)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        wh.commit({table: wh.write_table(table, batch)})

    query = (result.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint_location)
             .foreachBatch(publish)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    live = wh.live_versions()
    if table not in live:
        return build(spark.createDataFrame([], _KINDS[kind][0]), staff)
    return wh.read(live[table])
