"""Named jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the operational tables as ``{name}.parquet``.  Jobs that
report on the star share one loaded star per Spark application and source
folder: the first such job runs the full load into a fresh folder under the
session's checkpoint folder, and later jobs read the stored tables.  Jobs
that change a star (publication, holiday marking, grain changes, appends,
incremental refreshes, streams) work in a warehouse of their own, so they
never disturb the shared one.

Every function returns a DataFrame; report jobs return lazy plans over the
stored star, while load and maintenance jobs perform their writes when
called and return a summary or the resulting table.
"""

from __future__ import annotations

import datetime as _dt
import threading
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import approx as A
from starforge.plans import audit, customers, forecast, stockouts
from starforge.plans import dimensions as D
from starforge.plans import reports as R
from starforge.plans import source_queries as Q
from starforge.plans.facts import Dimensions, resolve_fact
from starforge.session import scratch_folder
from starforge.sources.operational import read_sources, unify_names
from starforge.sources.schemas import SOURCE_SCHEMAS
from starforge.sources.validation import validate_sources
from starforge.streaming.daily import run_daily_stream
from starforge.warehouse import evolve, fs, incremental
from starforge.warehouse.erasure import ERASED, erase_customers
from starforge.warehouse.load import (full_load, recover, reload_fact, stage_star, staged_publish, write_dimensions,
                                      write_fact)
from starforge.warehouse.model import append_rows, create_star, full_refresh
from starforge.warehouse.recurring import load_quarters
from starforge.warehouse.store import STAR_TABLES, Star, TableVersion, Warehouse

#: Holiday ranges used by the holiday reports: one June week in each year
#: of the rental history.
DEFAULT_HOLIDAYS = [("2005-06-14", "2005-06-20"), ("2006-06-14", "2006-06-20")]

#: Session setting that stores the shared star's fact in one folder per date.
PARTITION_FACT_CONF = "starforge.fact.partitionByDate"

#: Parameters of the parameterised reports.
QUARTER_YEAR = 2005
ACTIVITY_CUSTOMER_NAME = "Schools Circuit Account"
MANAGER_STAFF_ID = 1
FORECAST_DATES = ("2006-10-01", "2006-12-31")

#: Reports of a year's summary, besides one customer's days.
YEAR_REPORTS = ("revenue_by_category_month", "film_rentals_by_year", "revenue_by_quarter", "revenue_by_day_type",
                "revenue_by_store", "top_customers", "monthly_rental_trend", "category_performance",
                "rentals_by_weekday", "top_films_by_rentals", "store_monthly_revenue")

#: Tables appended in two parts by ``star_create_append_reload``, and the first date of the second.
DATED_TABLES, SECOND_APPEND_FROM = ("dim_time", "fact_revenue"), 20060101

#: Split used by the incremental jobs: renters created from this date are
#: the appended batch; rental changes from this instant and payments from
#: this wall-clock time are the refresh batch.
APPEND_FROM = "2006-01-01 00:00:00"
REFRESH_FROM_INSTANT = _dt.datetime(2006, 7, 1, tzinfo=_dt.timezone.utc)
REFRESH_FROM_WALL = "2006-07-01 00:00:00"

#: Rental changes from this instant on reach the published warehouse by a refresh.
UPKEEP_FROM = _dt.datetime(2006, 1, 1, tzinfo=_dt.timezone.utc)

#: The quarter whose lost customers are foretold, and the quarters that this is learnt from.
CHURN_QUARTER, CHURN_LEARNT_FROM = _dt.date(2006, 10, 1), [_dt.date(2005, 10, 1), _dt.date(2006, 7, 1)]


def _wall_clock(text: str):
    """A ``timestamp_ntz`` literal: compared with wall-clock columns, no time zone applies."""
    return F.lit(text).cast("timestamp_ntz")


class LoadedStar:
    """The star of one source folder, loaded when first asked for, and single tables beside it."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.src = read_sources(spark, source_dir)
        self.wh = Warehouse(spark, scratch_folder(spark, "star"))
        self.extra: dict[str, TableVersion] = {}
        self.lock = threading.RLock()
        self._star: Star | None = None

    @property
    def star(self) -> Star:
        with self.lock:
            if self._star is None:
                partitioned = self.spark.conf.get(PARTITION_FACT_CONF, "false").lower() == "true"
                self._star, _ = full_load(self.spark, self.src, self.wh.root, partition_by_date=partitioned,
                                          keep_state=False)
            return self._star

    def table_version(self, name: str, build) -> TableVersion:
        """A table written next to the live star (not published), built once."""
        with self.lock:
            if name not in self.extra:
                self.extra[name] = build()
            return self.extra[name]

    def part(self, *names: str) -> Star:
        """A star of the named dimensions alone; only their own sources are read."""
        versions = {}
        for name in names:
            if self._star is not None and name in self._star.versions:
                versions[name] = self._star.versions[name]
            elif name == "dim_staff":
                versions[name] = _staff_version(self)
            else:
                versions[name] = self.table_version(
                    name, lambda name=name: write_dimensions(self.wh, self.src, (name,))[name])
        return self.wh.star_of(versions)

    def dims(self) -> Dimensions:
        return self.star.dims()


_LOADED: dict[tuple, LoadedStar] = {}
_LOCK = threading.RLock()


def loaded(spark: SparkSession, source_dir: str) -> LoadedStar:
    """The star of ``source_dir`` in this application, loaded anew when the source files change."""
    folder = source_dir.rstrip("/")
    files = tuple(fs.state_of(spark, f"{folder}/{name}.parquet") for name in SOURCE_SCHEMAS)
    key = (spark.sparkContext.applicationId, folder, files)
    with _LOCK:
        if key not in _LOADED:
            _LOADED[key] = LoadedStar(spark, source_dir)
        return _LOADED[key]


def loaded_star(spark: SparkSession, source_dir: str) -> Star:
    """The shared star loaded from ``source_dir`` (see :func:`loaded`)."""
    return loaded(spark, source_dir).star


def _own_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, purpose))


def _holiday_calendar(star: Star) -> DataFrame:
    return D.mark_holidays(star.tables["dim_time"], DEFAULT_HOLIDAYS)


# -- dimension builds ------------------------------------------------------------

def dim_time_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension: one row per date with a rental, with calendar attributes."""
    return loaded(spark, source_dir).part("dim_time").tables["dim_time"]


def dim_category_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension: one keyed row per distinct category name."""
    return loaded(spark, source_dir).part("dim_category").tables["dim_category"]


def dim_film_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film dimension: distinct (title, year, rate, length) entries with keys."""
    return loaded(spark, source_dir).part("dim_film").tables["dim_film"]


def dim_customer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: renters flattened with address, city and country."""
    return loaded(spark, source_dir).part("dim_customer").tables["dim_customer"]


def dim_store_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension: stores with address, city, country and manager name."""
    return loaded(spark, source_dir).part("dim_store").tables["dim_store"]


def _staff_version(ls: LoadedStar) -> TableVersion:
    return ls.table_version("dim_staff", lambda: ls.wh.write_table("dim_staff", D.dim_staff(ls.src)))


def dim_staff_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff dimension: every staff member with name, email and store."""
    ls = loaded(spark, source_dir)
    return ls.wh.read(_staff_version(ls))


def surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense film keys 1..n in natural-key order, independent of partitioning."""
    src = read_sources(spark, source_dir)
    return D.dim_film(src)


# -- facts -----------------------------------------------------------------------

#: Dimensions that each fact below the final one resolves to.
GRAIN_DIMENSIONS = {
    "film": ("dim_time", "dim_category", "dim_film"),
    "customer": ("dim_time", "dim_category", "dim_film", "dim_customer"),
    "staff": ("dim_time", "dim_category", "dim_film", "dim_customer", "dim_store", "dim_staff"),
}


def _fact_version(ls: LoadedStar, grain: str) -> TableVersion:
    name = f"fact_by_{grain}"
    return ls.table_version(name, lambda: write_fact(
        ls.wh, ls.src, dict(ls.part(*GRAIN_DIMENSIONS[grain]).versions), grain, name=name))


def _resolved_fact(spark: SparkSession, source_dir: str, grain: str) -> DataFrame:
    ls = loaded(spark, source_dir)
    if grain == "store":
        return resolve_fact(ls.star.tables["fact_revenue"], ls.dims())
    return resolve_fact(ls.wh.read(_fact_version(ls, grain)), ls.part(*GRAIN_DIMENSIONS[grain]).dims())


def fact_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue fact at date x category x film, stored with keys and shown with natural values."""
    return _resolved_fact(spark, source_dir, "film")


def fact_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue fact at date x category x film x customer."""
    return _resolved_fact(spark, source_dir, "customer")


def fact_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final revenue fact, adding the store of the staff member who made the rental."""
    return _resolved_fact(spark, source_dir, "store")


def fact_by_store_folded(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final revenue fact with categories and films looked up ignoring case and accents."""
    star, _ = full_load(spark, unify_names(read_sources(spark, source_dir)), scratch_folder(spark, "folded-star"),
                        keep_state=False)
    return resolve_fact(star.tables["fact_revenue"], star.dims())


def fact_by_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue fact with the staff member as a sixth key."""
    return _resolved_fact(spark, source_dir, "staff")


def fact_table_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored row and column of the final fact, surrogate keys included."""
    return loaded_star(spark, source_dir).tables["fact_revenue"]


def revenue_by_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals and revenue per staff member from the staff-level fact."""
    ls = loaded(spark, source_dir)
    fact = ls.wh.read(_fact_version(ls, "staff"))
    staff = ls.wh.read(_staff_version(ls))
    per_staff = fact.groupBy("staff_key").agg(
        F.sum("total_rental").cast("long").alias("total_rentals"),
        F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"))
    return (per_staff.join(staff, "staff_key")
            .select("staff_id", "staff_name", "store_id", "total_rentals", "total_revenue")
            .orderBy(F.col("total_revenue").desc()))


# -- reports on the star -----------------------------------------------------------

def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category per calendar month (the flagship report)."""
    return R.revenue_by_category_month(loaded_star(spark, source_dir))


def revenue_by_category_month_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship report in calendar order, with the month number."""
    return R.revenue_by_category_month_chronological(loaded_star(spark, source_dir))


def film_rentals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per film title per year."""
    return R.film_rentals_by_year(loaded_star(spark, source_dir))


def revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year and quarter."""
    return R.revenue_by_quarter(loaded_star(spark, source_dir))


def revenue_by_quarter_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per quarter of one year (2005)."""
    return R.revenue_by_quarter_in_year(loaded_star(spark, source_dir), QUARTER_YEAR)


def revenue_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue on weekend days against weekdays."""
    return R.revenue_by_day_type(loaded_star(spark, source_dir))


def holiday_revenue_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue on the marked June holiday weeks, one row."""
    star = loaded_star(spark, source_dir)
    return R.holiday_revenue_total(star, _holiday_calendar(star))


def holiday_revenue_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue on each marked holiday date."""
    star = loaded_star(spark, source_dir)
    return R.holiday_revenue_by_date(star, _holiday_calendar(star))


def customer_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per customer and day, busiest first."""
    return R.customer_daily_activity(loaded_star(spark, source_dir))


def customer_daily_activity_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily activity of the customers named 'Schools Circuit Account'."""
    return R.customer_daily_activity(loaded_star(spark, source_dir), ACTIVITY_CUSTOMER_NAME)


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store with its manager's name."""
    return R.revenue_by_store(loaded_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with most rentals."""
    return R.top_customers(loaded_star(spark, source_dir), 10)


def monthly_rental_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per calendar month in month-name order."""
    return R.monthly_rental_trend(loaded_star(spark, source_dir))


def monthly_rental_trend_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per calendar month in calendar order."""
    return R.monthly_rental_trend(loaded_star(spark, source_dir), chronological=True)


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals and revenue per category, most rented first."""
    return R.category_performance(loaded_star(spark, source_dir))


def category_performance_folded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category performance with names grouped ignoring case and accents."""
    return R.category_performance_folded(loaded_star(spark, source_dir))


def rentals_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per day of the week, Monday to Sunday."""
    return R.rentals_by_weekday(loaded_star(spark, source_dir))


def top_films_by_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most rented titles with their revenue."""
    return R.top_films_by_rentals(loaded_star(spark, source_dir), 5)


def top_films_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten titles that earned most."""
    return R.top_films_by_revenue(loaded_star(spark, source_dir), 10)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country in the customer dimension."""
    return R.customers_by_country(loaded(spark, source_dir).part("dim_customer"))


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store per calendar month with the manager's name."""
    return R.store_monthly_revenue(loaded_star(spark, source_dir))


def store_monthly_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue change per store."""
    return R.store_monthly_revenue_change(loaded_star(spark, source_dir))


def revenue_by_category_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category per day."""
    return R.revenue_by_category_day(loaded_star(spark, source_dir))


def store_category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store, category and month."""
    return R.store_category_monthly_revenue(loaded_star(spark, source_dir))


def rentals_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per customer city and country."""
    return R.rentals_by_city(loaded_star(spark, source_dir))


def revenue_rollup_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unfiltered revenue report's total against the fact total."""
    return R.revenue_rollup_consistency(loaded_star(spark, source_dir))


# -- integrity ----------------------------------------------------------------------

def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values in star columns that must be unique, and shared film titles."""
    return audit.unique_key_violations(loaded_star(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the star's required columns."""
    return audit.not_null_violations(loaded_star(spark, source_dir))


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys that name no dimension row."""
    return audit.fact_orphan_keys(loaded_star(spark, source_dir))


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star values beyond their declared lengths and ranges."""
    return audit.domain_violations(loaded_star(spark, source_dir))


def star_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """All integrity findings over the loaded star in one result."""
    return audit.integrity_audit(loaded_star(spark, source_dir))


# -- source-side queries ----------------------------------------------------------

def customer_rental_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental with its customer's details and the rented film id."""
    ls = loaded(spark, source_dir)
    return Q.customer_rental_detail(ls.src, ls.part("dim_customer").tables["dim_customer"])


def store_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with address, country, city and manager name."""
    return Q.store_directory(read_sources(spark, source_dir))


def film_title_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals resolved to every film entry holding their film's title."""
    ls = loaded(spark, source_dir)
    return Q.film_title_key_lookup(ls.src, ls.part("dim_film").tables["dim_film"])


def manager_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category revenue of staff member 1's rentals (when a manager), beside the draft total."""
    return Q.manager_category_revenue(read_sources(spark, source_dir), MANAGER_STAFF_ID)


def rental_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each rental."""
    return Q.rental_latest_versions(read_sources(spark, source_dir))


def unpaid_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals that no payment names."""
    return Q.unpaid_rentals(read_sources(spark, source_dir))


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments that tie to no rental, with the reason."""
    return Q.orphan_payments(read_sources(spark, source_dir))


def payment_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money taken against money in the final fact."""
    ls = loaded(spark, source_dir)
    return Q.payment_fact_reconciliation(ls.src, ls.star.tables["fact_revenue"])


def source_extract_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts over the raw extracts; broken rows go to a quarantine folder."""
    findings, _ = validate_sources(read_sources(spark, source_dir), scratch_folder(spark, "quarantine"))
    return findings


# -- loads and maintenance ----------------------------------------------------------

def star_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of the star into a warehouse of its own; row counts per table."""
    _, counts = full_load(spark, read_sources(spark, source_dir), scratch_folder(spark, "full-load"), keep_state=False)
    return counts


def star_staged_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the star, check it and publish it only when clean."""
    _, rows = staged_publish(spark, read_sources(spark, source_dir), scratch_folder(spark, "staged"), keep_state=False)
    return rows


def star_swap_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a star, stop a second publication before its commit, then recover.

    The recovered live star is wholly the first one; the tables of the
    publication that stopped are listed as unpublished.
    """
    src = read_sources(spark, source_dir)
    wh = _own_warehouse(spark, "recovery")
    wh.commit(stage_star(wh, src))
    stage_star(wh, src)  # a second publication that stops before its commit
    return recover(spark, wh.root)


def fact_grain_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grow a stored date-category-film fact by null customer and store keys after film_key."""
    src = read_sources(spark, source_dir)
    wh = _own_warehouse(spark, "grain")
    dims = write_dimensions(wh, src, ("dim_time", "dim_category", "dim_film"))
    dims["fact_revenue"] = write_fact(wh, src, dims, "film")
    wh.commit(dims)
    evolve.evolve_fact_grain(wh, ["customer_key", "store_key"], after="film_key")
    star = wh.star()
    calendar = star.tables["dim_time"].select("date_key", "full_date")
    categories = star.tables["dim_category"].select("category_key", "category_name")
    films = star.tables["dim_film"].select("film_key", "film_title", "release_year", "rental_rate", "length")
    return (star.tables["fact_revenue"].join(calendar, "date_key").join(categories, "category_key")
            .join(films, "film_key")
            .select("full_date", "category_name", "film_title", "release_year", "rental_rate", "length",
                    "customer_key", "store_key", "total_rental", "total_revenue"))


def calendar_holiday_marking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark the June holiday weeks in a stored calendar and return the marked calendar."""
    src = read_sources(spark, source_dir)
    wh = _own_warehouse(spark, "holidays")
    wh.commit(write_dimensions(wh, src, ("dim_time",)))
    evolve.mark_stored_holidays(wh, DEFAULT_HOLIDAYS)
    return wh.star().tables["dim_time"].select("date_key", "full_date", "is_holiday")


def dimension_incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store customers created before 2006, append later ones with continuing keys."""
    src = read_sources(spark, source_dir)
    wh = _own_warehouse(spark, "append")
    early = src.replace(renter=src.renter.filter(F.col("create_date") < _wall_clock(APPEND_FROM)))
    wh.commit(write_dimensions(wh, early, ("dim_customer",)))
    known = wh.star().tables["dim_customer"].agg(F.max("customer_key")).first()[0] or 0
    version, _ = incremental.append_dimension_members(wh, "dim_customer", D.customer_rows(src))
    wh.commit({"dim_customer": version})
    return wh.star().tables["dim_customer"].select("customer_id", "customer_key",
                                                   (F.col("customer_key") > known).alias("is_new"))


def fact_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load rentals and payments up to mid-2006, then merge the rest incrementally."""
    src = read_sources(spark, source_dir)
    first = src.replace(
        rental=src.rental.filter(F.col("last_update") < F.lit(REFRESH_FROM_INSTANT)),
        payment=src.payment.filter(F.col("payment_date") < _wall_clock(REFRESH_FROM_WALL)))
    new_rentals = src.rental.filter(F.col("last_update") >= F.lit(REFRESH_FROM_INSTANT))
    new_payments = src.payment.filter(F.col("payment_date") >= _wall_clock(REFRESH_FROM_WALL))
    wh = _own_warehouse(spark, "refresh")
    full_load(spark, first, wh.root)
    star = incremental.refresh_star(wh, src, new_rentals, new_payments)
    return resolve_fact(star.tables["fact_revenue"], star.dims())


def recurring_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load rentals and payments quarter by quarter as they arrived; what the star holds after each load."""
    return load_quarters(_own_warehouse(spark, "recurring"), read_sources(spark, source_dir))


def published_warehouse_upkeep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a warehouse, then refresh it, mark holidays and reload its fact, each in a run of its own.

    Shows what the stored tables hold after each run.
    """
    src, root, rows = read_sources(spark, source_dir), scratch_folder(spark, "upkeep"), []
    first = src.replace(rental=src.rental.filter(F.col("last_update") < F.lit(UPKEEP_FROM)),
                        payment=src.payment.filter(F.col("payment_date") < _wall_clock(APPEND_FROM)))
    runs = {
        "publish": lambda wh: full_load(spark, first, wh.root),
        "mark 2005": lambda wh: evolve.mark_stored_holidays(wh, DEFAULT_HOLIDAYS[:1]),
        "refresh": lambda wh: incremental.refresh_all(wh, src),
        "mark 2006": lambda wh: evolve.mark_stored_holidays(wh, DEFAULT_HOLIDAYS[1:]),
        "reload": lambda wh: reload_fact(wh, src),
    }
    for name, run in runs.items():
        run(Warehouse(spark, root))
        star = Warehouse(spark, root).star()
        days, holidays = star.tables["dim_time"].agg(F.count("*"), F.count_if("is_holiday")).first()
        rentals, revenue = star.tables["fact_revenue"].agg(
            F.coalesce(F.sum("total_rental"), F.lit(0)),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(18,2)")).first()
        rows.append((name, days, holidays, rentals, revenue, R.holiday_revenue_total(star).first()[0]))
    return spark.createDataFrame(rows, "run string, calendar_days long, holidays long, total_rentals long, "
                                       "total_revenue decimal(18,2), holiday_revenue decimal(18,2)")


def customer_data_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the personal data of inactive renters, load the star again, and show its customers."""
    src, root = read_sources(spark, source_dir), scratch_folder(spark, "erasure")
    full_load(spark, src, root, keep_state=False)
    wh = Warehouse(spark, root)
    erase_customers(wh, src.renter.filter(~F.col("active")).select("customer_id"))
    star, _ = full_load(spark, src, root, keep_state=False)
    erased = star.tables[ERASED].withColumn("erased", F.lit(True))
    return (star.tables["dim_customer"].drop("customer_key").join(erased, "customer_id", "left")
            .withColumn("erased", F.coalesce("erased", F.lit(False))))


def star_create_append_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the star's tables empty, append to them twice, then empty and reload them.

    Lists each table's rows and stored columns after every stage.
    """
    loaded_tables = loaded_star(spark, source_dir).tables
    wh, rows = _own_warehouse(spark, "tables"), []

    def note(stage: str) -> None:
        star = wh.star()
        for name in STAR_TABLES:
            columns = ", ".join(f"{c} {kind}" for c, kind in star.tables[name].dtypes)
            rows.append((stage, name, star.counts[name], columns))

    create_star(wh)
    note("created")
    for name in STAR_TABLES:
        table = loaded_tables[name]
        append_rows(wh, name, table.filter(F.col("date_key") < SECOND_APPEND_FROM) if name in DATED_TABLES else table)
    note("first append")
    for name in DATED_TABLES:
        append_rows(wh, name, loaded_tables[name].filter(F.col("date_key") >= SECOND_APPEND_FROM))
    note("second append")
    for name in STAR_TABLES:
        full_refresh(wh, name, loaded_tables[name])
    note("reloaded")
    return spark.createDataFrame(rows, "stage string, table_name string, n_rows long, stored_columns string")


def stored_star_year_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the star, then write a year's reports from the stored tables and sum them up."""
    root = scratch_folder(spark, "stored-star")
    full_load(spark, read_sources(spark, source_dir), root, keep_state=False)
    star = R.in_year(Warehouse(spark, root).star(), QUARTER_YEAR)
    reports = {name: getattr(R, name)(star) for name in YEAR_REPORTS}
    reports["customer_daily_activity_by_name"] = R.customer_daily_activity(star, ACTIVITY_CUSTOMER_NAME)
    summaries = []
    for name, report in reports.items():
        report.write.parquet(f"{root}/reports/{name}")
        stored = spark.read.parquet(f"{root}/reports/{name}")

        def total(columns: tuple[str, ...], kind: str, stored: DataFrame = stored) -> Column:
            found = [c for c in columns if c in stored.columns]
            return (F.coalesce(F.sum(found[0]), F.lit(0)) if found else F.lit(None)).cast(kind)

        summaries.append(stored.agg(
            F.lit(name).alias("report_name"), F.count("*").alias("n_rows"),
            total(("total_rentals", "total_rental"), "long").alias("total_rentals"),
            total(("total_revenue", "revenue_per_quarter"), "decimal(18,2)").alias("total_revenue")))
    return reduce(DataFrame.unionByName, summaries)


# -- streams and approximations --------------------------------------------------

def _stream(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    src = read_sources(spark, source_dir)
    folder = scratch_folder(spark, f"{kind}-stream")
    return run_daily_stream(spark, kind, f"{source_dir.rstrip('/')}/{kind}[.]parquet", src.staff,
                            f"{folder}/warehouse", f"{folder}/checkpoint")


def rental_stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rentals per day and store, maintained by a stream over the rental extract."""
    return _stream(spark, source_dir, "rental")


def payment_stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and payments per day and store, maintained by a stream over the payment extract."""
    return _stream(spark, source_dir, "payment")


def approx_distinct_renters_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct renting customers per month."""
    return A.approx_distinct_renters_by_month(read_sources(spark, source_dir).rental)


def approx_rental_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of rental hours per store."""
    src = read_sources(spark, source_dir)
    return A.approx_rental_duration_percentiles(src.rental, src.staff)



# -- further reports ---------------------------------------------------------------

def customer_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, revenue and first/last rental date per customer, most revenue first."""
    return R.customer_lifetime_revenue(loaded_star(spark, source_dir))


def store_inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per physical copy per store and month."""
    return Q.store_inventory_turnover(read_sources(spark, source_dir))


def late_return_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned and late-returned rentals per store and month."""
    return Q.late_return_report(read_sources(spark, source_dir))


def film_category_bridge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films by number of categories, with the revenue the bridge and title lookups multiply."""
    ls = loaded(spark, source_dir)
    return Q.film_category_bridge_audit(ls.src, ls.star.tables["dim_film"])


def payment_timing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from rental to payment per store and month, early payments included."""
    return Q.payment_timing_report(read_sources(spark, source_dir))


def customer_churn_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers lost per month and store: no rental in the 90 days after their last one."""
    return R.customer_churn_by_month(loaded_star(spark, source_dir))


def film_titles_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten titles that most customers of each film title also rented."""
    return R.film_titles_rented_together(loaded_star(spark, source_dir))


def store_rental_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's expected and true rentals per day of the last quarter of 2006."""
    return forecast.store_rental_forecast(loaded_star(spark, source_dir), *FORECAST_DATES)


def customer_identity_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renters registered under several ids, with each person's rentals and revenue as a whole."""
    ls = loaded(spark, source_dir)
    return customers.identity_merge(ls.src, ls.star)


def customer_churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk that each customer rents nothing in the last quarter of 2006, and whether they did."""
    return customers.churn_risk(loaded_star(spark, source_dir), CHURN_QUARTER, CHURN_LEARNT_FROM)


def film_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how long each store had every copy of a film out."""
    return stockouts.film_stockouts(read_sources(spark, source_dir))
