"""Loading the star: full reload and staged, checked publication.

A load builds the five dimensions and the final fact from the operational
sources and writes each as a new table version.  The dimensions are
materialised first (their keys are assigned once), and the fact is built
against the *stored* dimensions, so every fact key resolves by construction
and the broadcast decisions use the stored row counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys
from starforge.plans import dimensions as D
from starforge.plans.audit import blocking_findings
from starforge.plans.facts import build_fact, copy_bridge, staff_stores
from starforge.session import settings
from starforge.sources.operational import Sources
from starforge.warehouse.erasure import without_erased
from starforge.warehouse.model import declared
from starforge.warehouse.store import FACT_COMPANIONS, SPREAD, STAR_TABLES, Star, TableVersion, Warehouse

#: The fact's partition column where it is stored by date.
FACT_DATE = "date_key"

#: Rentals and payments are a few numbers a row and shrink to a small part when shuffled, so that a task at
#: Spark's usual 64 MB holds a gigabyte of them in memory.
FACT_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "12MB"}

#: Spark joins small parts of a shuffle to tasks of that size but doesn't split large ones, so a session with few
#: shuffle partitions gets this many parts all the same.
FACT_PARTS = 200

#: Rentals whose rows lie together in the logs.
LOG_BLOCK = 1 << 20

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id", "last_update"]
PAYMENT_COLUMNS = ["rental_id", "payment_id", "amount"]

#: Unkeyed rows of each dimension whose keys are generated.
MEMBERS = {
    "dim_category": lambda src: D.category_names(src.category),
    "dim_film": lambda src: D.film_entries(src.film),
    "dim_customer": D.customer_rows,
    "dim_store": D.store_rows,
}

DIMENSIONS = ("dim_time", *MEMBERS)


def fact_tasks(spark: SparkSession) -> dict[str, str]:
    """Session settings for building the fact in small tasks, also where the session asks for few partitions."""
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    asked = [spark.conf.get(name, "1") for name in (parts, "spark.sql.shuffle.partitions")]
    return {**FACT_TASKS, parts: str(max(FACT_PARTS, *map(int, asked)))}


def member_rows(wh: Warehouse, src: Sources, name: str) -> DataFrame:
    """The members that dimension ``name`` has by the sources, erased personal data left out."""
    rows = MEMBERS[name](src)
    return without_erased(wh, rows) if name == "dim_customer" else rows


def _write_dimension(wh: Warehouse, src: Sources, name: str) -> TableVersion:
    rows = (D.dim_time(src.rental, "rental_date") if name == "dim_time" else
            assign_surrogate_keys(member_rows(wh, src, name), D.KEY_COLUMNS[name], D.NATURAL_KEYS[name]))
    return wh.write_table(name, declared(name, rows))


def write_dimensions(wh: Warehouse, src: Sources, names=DIMENSIONS) -> dict[str, TableVersion]:
    """Build and write the named dimensions as new (unpublished) versions.

    The builds are independent, so their Spark jobs are submitted from a
    few driver threads at once; the scheduler runs them side by side, which
    keeps the cluster busy while small dimensions wait on job overheads.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(zip(names, pool.map(lambda name: _write_dimension(wh, src, name), names)))


def write_lookups(wh: Warehouse, src: Sources, dims: dict[str, TableVersion]) -> dict[str, TableVersion]:
    """Store what leads from a rental to its fact keys: ``copy_bridge`` and ``staff_stores``.

    The bridge (inventory_id -> category_key, film_key) is sized by the
    catalogue; its stored row count lets the fact load broadcast it with a
    proven bound, and otherwise resolve copy, film, categories and title
    entries in one join.  A refresh compares both with those of the last load.
    """
    star = wh.star_of(dims).dims()
    lookups = {"copy_bridge": wh.write_table("copy_bridge", copy_bridge(src, star))}
    if "dim_store" in dims:
        lookups["staff_stores"] = wh.write_table("staff_stores", staff_stores(src, star))
    return lookups


def write_fact(wh: Warehouse, src: Sources, dims: dict[str, TableVersion], grain: str = "store",
               name: str = "fact_revenue", partition_by_date: bool = False) -> TableVersion:
    """Build the fact against stored dimension versions and write it as a new version.

    The lookups are stored first when ``dims`` lacks them (and added to
    ``dims``).  With ``partition_by_date`` each date gets a folder, so that date
    filters skip the others and a refresh replaces only the dates it touches;
    this costs one more shuffle of the fact at load time.
    """
    if "copy_bridge" not in dims:
        dims |= write_lookups(wh, src, dims)
    fact = build_fact(src, wh.star_of(dims).dims(), grain)
    if grain == "store":
        fact = declared("fact_revenue", fact)
    with settings(wh.spark, fact_tasks(wh.spark)):
        return wh.write_table(name, fact, FACT_DATE if partition_by_date else None)


def summary_of(fact: DataFrame) -> DataFrame:
    """The fact per date, category and store: all that most reports need."""
    return fact.groupBy("date_key", "category_key", "store_key").agg(
        F.sum("total_rental").alias("total_rental"), F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"))


def log_rows(src: Sources) -> dict[str, DataFrame]:
    """The rental and payment rows of ``src`` as the logs hold them, by blocks of rentals.

    Repeats and older versions stay: whatever reads the logs reduces them, and doing so here takes a shuffle more.
    """
    block = F.expr(f"rental_id DIV {LOG_BLOCK}").alias("block")
    return {name: rows.filter("rental_id IS NOT NULL").select(*columns, block) for name, rows, columns in (
        ("rental_log", src.rental, RENTAL_COLUMNS), ("payment_log", src.payment, PAYMENT_COLUMNS))}


def write_fact_tables(wh: Warehouse, src: Sources, dims: dict[str, TableVersion], partition_by_date: bool = False,
                      keep_state: bool = False) -> dict[str, TableVersion]:
    """The final fact, its summary and, with ``keep_state``, the logs that its refreshes need."""
    def of_fact() -> dict[str, TableVersion]:
        fact = write_fact(wh, src, dims, partition_by_date=partition_by_date or keep_state)
        return {"fact_revenue": fact, "fact_summary": wh.write_table("fact_summary", summary_of(wh.read(fact)))}

    if not keep_state:
        return of_fact()
    # The logs don't wait for the fact.  All writes share the settings made here, whichever ends first.
    with settings(wh.spark, {**fact_tasks(wh.spark), **SPREAD}), ThreadPoolExecutor(max_workers=2) as pool:
        logs = {name: pool.submit(wh.write_table, name, rows, "block") for name, rows in log_rows(src).items()}
        return of_fact() | {name: log.result() for name, log in logs.items()}


def stage_star(wh: Warehouse, src: Sources, record: bool = True, partition_by_date: bool = False,
               keep_state: bool = False) -> dict[str, TableVersion]:
    """Write the star's tables as new versions (recorded as staged unless ``record`` is false).

    With ``keep_state`` the star can be refreshed later; its fact is then stored by date.
    """
    versions = write_dimensions(wh, src)
    versions |= write_fact_tables(wh, src, versions, partition_by_date, keep_state)
    if record:
        wh.record_staging(versions)
    return versions


def full_load(spark: SparkSession, src: Sources, root: str,
              partition_by_date: bool = False, keep_state: bool = True) -> tuple[Star, DataFrame]:
    """Reload the whole star, replacing earlier contents; returns the star and row counts.

    Every table is rebuilt from the sources and published in one commit, so
    running the load twice yields the same tables and counts.  Without
    ``keep_state`` the star can't be refreshed incrementally.
    """
    wh = Warehouse(spark, root)
    wh.commit(stage_star(wh, src, False, partition_by_date, keep_state), without=FACT_COMPANIONS)
    star = wh.star()
    counts = spark.createDataFrame([(name, int(star.counts[name])) for name in STAR_TABLES],
                                   "table_name string, n_rows bigint")
    return star, counts


def reload_fact(wh: Warehouse, src: Sources) -> Star:
    """Empty the live fact and fill it again; the dimensions, holiday marks included, stay as they are."""
    wh.finish()
    dims = {name: v for name, v in wh.live_versions().items() if name in DIMENSIONS}
    wh.commit(write_fact_tables(wh, src, dims, keep_state=True) | dims, without=FACT_COMPANIONS)
    return wh.star()


@dataclass
class PublishResult:
    published: bool
    staged: dict[str, TableVersion]
    findings: dict[str, int]

    def as_rows(self) -> list[tuple]:
        return [(name, int(self.staged[name].n_rows), int(self.findings.get(name, 0)), self.published)
                for name in STAR_TABLES]


def reads_back(wh: Warehouse, versions: dict[str, TableVersion]) -> bool:
    """Whether each of the star's tables has as many rows as were written."""
    return all(name in versions and wh.read(versions[name]).count() == versions[name].n_rows for name in STAR_TABLES)


def publish_staged(wh: Warehouse, staged: dict[str, TableVersion]) -> PublishResult:
    """Check a staged star and publish it only if it reads back and has no blocking finding.

    Otherwise every view stays as it was, and the staged tables stay for inspection.
    """
    findings = {r["table_name"]: int(r["n_findings"]) for r in blocking_findings(wh.star_of(staged)).collect()}
    clean = all(v == 0 for v in findings.values()) and reads_back(wh, staged)
    if clean:
        wh.commit(staged, without=FACT_COMPANIONS)
    return PublishResult(clean, staged, findings)


def staged_publish(spark: SparkSession, src: Sources, root: str,
                   tamper=None, partition_by_date: bool = False, keep_state: bool = True) -> tuple[PublishResult, DataFrame]:
    """Stage the star, check it and swap it in only when clean.

    ``tamper`` (optional) maps a table name to a function applied to its
    staged DataFrame before writing; tests use it to plant faults.
    """
    wh = Warehouse(spark, root)
    versions = stage_star(wh, src, not tamper, partition_by_date, keep_state)
    if tamper:
        versions |= {name: wh.write_table(name, change(wh.read(versions[name]))) for name, change in tamper.items()}
        wh.record_staging(versions)
    result = publish_staged(wh, versions)
    rows = spark.createDataFrame(result.as_rows(),
                                 "table_name string, staged_rows bigint, n_findings bigint, published boolean")
    return result, rows


def recover(spark: SparkSession, root: str, roll_forward: bool = False) -> DataFrame:
    """Bring a warehouse back to a consistent live star after an interrupted run.

    A publication that stopped before it was done left the old star wholly
    live; its tables are listed as ``unpublished``.  With ``roll_forward`` they
    are checked and published after all, if they read back completely.  A refresh
    that stopped while it changed the fact is finished.

    Returns ``table_name, stored_as, n_rows, readable, state``.
    """
    wh = Warehouse(spark, root)
    wh.finish()
    if roll_forward and reads_back(wh, wh.staged_versions()):
        publish_staged(wh, wh.staged_versions())
    live, staged, rows = wh.live_versions(), wh.staged_versions(), []
    for name in STAR_TABLES:
        if name not in live:
            rows.append((name, None, None, False, "missing"))
        for state, version in (("live", live.get(name)), ("unpublished", staged.get(name))):
            if version:
                n = wh.read(version).count()
                rows.append((name, version.table, n, n == version.n_rows, state))
    return spark.createDataFrame(rows, "table_name string, stored_as string, n_rows bigint, readable boolean, state string")


