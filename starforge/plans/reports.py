"""Reports over the stored star.

Each report reads the final fact and the dimensions it names.  Two plan
shapes recur:

* calendar, category and store are bounded dimensions: reports on these alone
  read the summary stored with the fact, broadcast the dimensions (after a check
  of their stored row counts) and aggregate once by the report's final keys;
* customer and film grow with the business: the fact is first reduced to
  one row per surrogate key (a partial aggregate that collapses even a bulk
  customer to one row per task), and only then joined to the dimension.

Month names sort alphabetically by default, the long-standing order of these reports;
the ``*_chronological`` variants sort by month number.  Top-k reports break
ties explicitly so their output is deterministic.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.calendar import date_of_key, day_type, weekday_position
from starforge.functions.text import fold_case_accents
from starforge.operators.joins import bounded_broadcast
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.pairs import top_partners

REVENUE = "decimal(18,2)"


def _dim(star, name: str, *columns: str) -> DataFrame:
    return bounded_broadcast(star.tables[name].select(*columns), known_rows=star.counts.get(name))


def _fact(star, *columns: str) -> DataFrame:
    return star.tables["fact_revenue"].select(*columns)


def _sales(star, *columns: str) -> DataFrame:
    """The fact's sums by date, category and store: from the stored summary, if the star has one."""
    return star.tables.get("fact_summary", star.tables["fact_revenue"]).select(*columns)


def _revenue_sum(column: str = "total_revenue", alias: str = "total_revenue"):
    return F.sum(column).cast(REVENUE).alias(alias)


def _rental_sum(alias: str = "total_rentals"):
    return F.sum("total_rental").cast("long").alias(alias)


# -- calendar and category ---------------------------------------------------

def _by_category_month(star) -> DataFrame:
    fact = _sales(star, "date_key", "category_key", "total_revenue")
    return (fact.join(_dim(star, "dim_time", "date_key", "year", "month", "month_number"), "date_key")
            .join(_dim(star, "dim_category", "category_key", "category_name"), "category_key")
            .groupBy("category_name", "year", "month", "month_number")
            .agg(_revenue_sum()))


def revenue_by_category_month(star) -> DataFrame:
    """Revenue per category and calendar month; ordered by year, month name, category."""
    return (_by_category_month(star)
            .select("category_name", "year", "month", "total_revenue")
            .orderBy("year", "month", "category_name"))


def revenue_by_category_month_chronological(star) -> DataFrame:
    """The category-by-month revenue in calendar order, with the month number."""
    return (_by_category_month(star)
            .select("category_name", "year", "month_number", "month", "total_revenue")
            .orderBy("year", "month_number", "category_name"))


def film_rentals_by_year(star) -> DataFrame:
    """Rentals per film title and year; entries sharing a title merge."""
    per_film = (_fact(star, "date_key", "film_key", "total_rental")
                .join(_dim(star, "dim_time", "date_key", "year"), "date_key")
                .groupBy("year", "film_key").agg(F.sum("total_rental").alias("total_rental")))
    films = star.tables["dim_film"].select("film_key", "film_title")
    return (per_film.join(films, "film_key")
            .groupBy("year", "film_title").agg(_rental_sum())
            .orderBy(F.col("year"), F.col("total_rentals").desc()))


def revenue_by_quarter(star) -> DataFrame:
    """Revenue per year and quarter, ordered by quarter only."""
    return (_sales(star, "date_key", "total_revenue")
            .join(_dim(star, "dim_time", "date_key", "year", "quarter"), "date_key")
            .groupBy("year", "quarter").agg(_revenue_sum("total_revenue", "revenue_per_quarter"))
            .orderBy("quarter"))


def revenue_by_quarter_in_year(star, year: int) -> DataFrame:
    """Revenue per quarter of one year.

    The year becomes a ``date_key`` range on the fact scan, so Parquet
    statistics skip the row groups of other years.
    """
    low, high = year * 10000 + 101, year * 10000 + 1231
    fact = _sales(star, "date_key", "total_revenue").filter(F.col("date_key").between(low, high))
    calendar = star.tables["dim_time"].filter(F.col("year") == year).select("date_key", "year", "quarter")
    return (fact.join(bounded_broadcast(calendar, known_rows=star.counts.get("dim_time")), "date_key")
            .groupBy("year", "quarter").agg(_revenue_sum("total_revenue", "revenue_per_quarter"))
            .orderBy("quarter"))


def revenue_by_day_type(star) -> DataFrame:
    """Revenue on weekend days against weekdays (at most two rows)."""
    return (_sales(star, "date_key", "total_revenue")
            .join(_dim(star, "dim_time", "date_key", "is_weekend"), "date_key")
            .groupBy(day_type(F.col("is_weekend")).alias("day_type"))
            .agg(_revenue_sum()))


def _holidays(star, calendar: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The fact's revenue on holidays and the holidays' calendar rows.

    Holidays are few (a calendar has one row per date), so their keys go into
    the filter of the fact's scan, which then skips all other files and row groups.
    """
    calendar = calendar if calendar is not None else star.tables["dim_time"]
    holidays = calendar.filter(F.col("is_holiday")).select("date_key", "full_date")
    keys = [r["date_key"] for r in holidays.select("date_key").collect()]
    return _sales(star, "date_key", "total_revenue").filter(F.col("date_key").isin(keys)), holidays


def holiday_revenue_total(star, calendar: DataFrame | None = None) -> DataFrame:
    """Total revenue on holiday dates: always one row, null when there is none."""
    fact, _ = _holidays(star, calendar)
    return fact.agg(_revenue_sum())


def holiday_revenue_by_date(star, calendar: DataFrame | None = None) -> DataFrame:
    """Revenue on each holiday date with fact rows, by date."""
    fact, holidays = _holidays(star, calendar)
    return (fact.groupBy("date_key").agg(_revenue_sum()).join(holidays, "date_key")
            .select("full_date", "total_revenue").orderBy("full_date"))


def monthly_rental_trend(star, chronological: bool = False) -> DataFrame:
    """Rentals per calendar month; month-name order unless ``chronological``."""
    grouped = (_sales(star, "date_key", "total_rental")
               .join(_dim(star, "dim_time", "date_key", "year", "month", "month_number"), "date_key")
               .groupBy("year", "month", "month_number").agg(_rental_sum()))
    if chronological:
        return grouped.select("year", "month_number", "month", "total_rentals").orderBy("year", "month_number")
    return grouped.select("year", "month", "total_rentals").orderBy("year", "month")


def rentals_by_weekday(star) -> DataFrame:
    """Rentals per day of the week, Monday to Sunday."""
    return (_sales(star, "date_key", "total_rental")
            .join(_dim(star, "dim_time", "date_key", "day_of_week"), "date_key")
            .groupBy("day_of_week").agg(_rental_sum())
            .orderBy(weekday_position(F.col("day_of_week"))))


def category_performance(star) -> DataFrame:
    """Rentals and revenue per category name, most rented first."""
    return (_sales(star, "category_key", "total_rental", "total_revenue")
            .join(_dim(star, "dim_category", "category_key", "category_name"), "category_key")
            .groupBy("category_name").agg(_rental_sum(), _revenue_sum())
            .orderBy(F.col("total_rentals").desc()))


def category_performance_folded(star) -> DataFrame:
    """Category performance with names equal up to case and accents grouped together.

    Grouping uses a case- and accent-insensitive collation inside the JVM;
    one spelling of each group is reported.
    """
    per_category = (_sales(star, "category_key", "total_rental", "total_revenue")
                    .groupBy("category_key")
                    .agg(F.sum("total_rental").alias("total_rental"), F.sum("total_revenue").alias("total_revenue")))
    named = per_category.join(_dim(star, "dim_category", "category_key", "category_name"), "category_key")
    grouped = (named.groupBy(fold_case_accents("category_name").alias("folded"))
               .agg(F.min(F.col("category_name")).alias("category_name"), _rental_sum(), _revenue_sum()))
    return grouped.select("category_name", "total_rentals", "total_revenue").orderBy(F.col("total_rentals").desc())


def revenue_by_category_day(star) -> DataFrame:
    """Revenue per category per day, by date then category."""
    return (_sales(star, "date_key", "category_key", "total_revenue")
            .join(_dim(star, "dim_time", "date_key", "full_date"), "date_key")
            .join(_dim(star, "dim_category", "category_key", "category_name"), "category_key")
            .groupBy("full_date", "category_name").agg(_revenue_sum())
            .orderBy("full_date", "category_name"))


# -- store -------------------------------------------------------------------

def revenue_by_store(star) -> DataFrame:
    """Revenue per store with its manager's name."""
    return (_sales(star, "store_key", "total_revenue")
            .join(_dim(star, "dim_store", "store_key", "store_id", "manager_name"), "store_key")
            .groupBy("store_key", "store_id", "manager_name").agg(_revenue_sum()))


def _store_months(star) -> DataFrame:
    return (_sales(star, "date_key", "store_key", "total_revenue")
            .join(_dim(star, "dim_time", "date_key", "year", "month", "month_number"), "date_key")
            .join(_dim(star, "dim_store", "store_key", "store_id", "manager_name"), "store_key"))


def store_monthly_revenue(star) -> DataFrame:
    """Revenue per store per calendar month; by year, month name, store."""
    return (_store_months(star)
            .groupBy("year", "month", "store_id", "manager_name").agg(_revenue_sum())
            .select("year", "month", "store_id", "manager_name", "total_revenue")
            .orderBy("year", "month", "store_id"))


def store_monthly_revenue_change(star) -> DataFrame:
    """Month-over-month revenue change per store.

    The previous month's total comes from a range frame of exactly one month
    before (``year * 12 + month``), so a month without sales yields null
    rather than an older month.  The window is partitioned by store over at
    most one row per month.
    """
    monthly = (_store_months(star)
               .groupBy("store_id", "year", "month_number").agg(_revenue_sum())
               .withColumn("_month_index", F.col("year") * 12 + F.col("month_number")))
    previous_month = Window.partitionBy("store_id").orderBy("_month_index").rangeBetween(-1, -1)
    previous = F.sum("total_revenue").over(previous_month).cast(REVENUE)
    return (monthly.withColumn("previous_revenue", previous)
            .withColumn("change", (F.col("total_revenue") - F.col("previous_revenue")).cast(REVENUE))
            .select("store_id", "year", "month_number", "total_revenue", "previous_revenue", "change")
            .orderBy("store_id", "year", "month_number"))


def store_category_monthly_revenue(star) -> DataFrame:
    """Revenue per store, category and month, ordered by the four keys."""
    return (_sales(star, "date_key", "category_key", "store_key", "total_revenue")
            .join(_dim(star, "dim_time", "date_key", "year", "month_number"), "date_key")
            .join(_dim(star, "dim_category", "category_key", "category_name"), "category_key")
            .join(_dim(star, "dim_store", "store_key", "store_id"), "store_key")
            .groupBy("store_id", "category_name", "year", "month_number").agg(_revenue_sum())
            .orderBy("store_id", "category_name", "year", "month_number"))


# -- customer ----------------------------------------------------------------

def customer_daily_activity(star, customer_name: str | None = None) -> DataFrame:
    """Fact rows per customer and day (not their rental sum), busiest first.

    With ``customer_name`` only customers bearing exactly that name are kept;
    the filter runs on the customer dimension before the fact is joined.
    """
    customers = star.tables["dim_customer"].select("customer_key", "customer_id", "customer_name")
    if customer_name is not None:
        customers = customers.filter(F.col("customer_name") == F.lit(customer_name))
        fact = _fact(star, "customer_key", "date_key").join(customers.select("customer_key"), "customer_key",
                                                            "left_semi")
    else:
        fact = _fact(star, "customer_key", "date_key")
    per_day = fact.groupBy("customer_key", "date_key").agg(F.count(F.lit(1)).alias("total_rental"))
    return (per_day.join(customers, "customer_key")
            .join(_dim(star, "dim_time", "date_key", "full_date"), "date_key")
            .select("customer_key", "customer_id", "customer_name", "full_date", "total_rental")
            # Most days hold one row: further sort keys spread them over tasks.
            .orderBy(F.col("total_rental").desc(), "customer_id", "full_date"))


def _rentals_per_customer(star) -> DataFrame:
    return (_fact(star, "customer_key", "total_rental")
            .groupBy("customer_key").agg(F.sum("total_rental").cast("long").alias("total_rentals")))


def top_customers(star, n: int = 10) -> DataFrame:
    """The ``n`` customers with most rentals; ties by ``customer_id``."""
    customers = star.tables["dim_customer"].select("customer_key", "customer_id", "customer_name")
    return (_rentals_per_customer(star).join(customers, "customer_key")
            .select("customer_id", "customer_name", "total_rentals")
            .orderBy(F.col("total_rentals").desc(), F.col("customer_id").asc())
            .limit(n))


def rentals_by_city(star) -> DataFrame:
    """Rentals per customer city and country, busiest first."""
    customers = star.tables["dim_customer"].select("customer_key", "city", "country")
    return (_rentals_per_customer(star).join(customers, "customer_key")
            .groupBy("country", "city").agg(F.sum("total_rentals").cast("long").alias("total_rentals"))
            .orderBy(F.col("total_rentals").desc()))


def customers_by_country(star) -> DataFrame:
    """Customers per country in the customer dimension, renters or not."""
    return (star.tables["dim_customer"].groupBy("country")
            .agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.col("total_customers").desc()))


# -- film --------------------------------------------------------------------

def _per_title(star) -> DataFrame:
    per_film = (_fact(star, "film_key", "total_rental", "total_revenue")
                .groupBy("film_key")
                .agg(F.sum("total_rental").alias("total_rental"), F.sum("total_revenue").alias("total_revenue")))
    films = star.tables["dim_film"].select("film_key", "film_title")
    return (per_film.join(films, "film_key")
            .groupBy("film_title").agg(_rental_sum(), _revenue_sum()))


def top_films_by_rentals(star, n: int = 5) -> DataFrame:
    """The ``n`` most rented titles with their revenue; ties by title."""
    return (_per_title(star)
            .orderBy(F.col("total_rentals").desc(), F.col("film_title").asc())
            .limit(n))


def top_films_by_revenue(star, n: int = 10) -> DataFrame:
    """The ``n`` titles that earned most; ties by title."""
    return (_per_title(star).select("film_title", "total_revenue")
            .orderBy(F.col("total_revenue").desc(), F.col("film_title").asc())
            .limit(n))


# -- consistency -------------------------------------------------------------

#: Unfiltered revenue reports and their revenue column.
ROLLUP_REPORTS = {
    "revenue_by_category_month": (revenue_by_category_month, "total_revenue"),
    "revenue_by_quarter": (revenue_by_quarter, "revenue_per_quarter"),
    "revenue_by_day_type": (revenue_by_day_type, "total_revenue"),
    "revenue_by_store": (revenue_by_store, "total_revenue"),
    "category_performance": (category_performance, "total_revenue"),
    "store_monthly_revenue": (store_monthly_revenue, "total_revenue"),
    "revenue_by_category_day": (revenue_by_category_day, "total_revenue"),
    "store_category_monthly_revenue": (store_category_monthly_revenue, "total_revenue"),
}


def revenue_rollup_consistency(star) -> DataFrame:
    """Each unfiltered revenue report's total against the fact's total.

    The report totals and the fact total form a union of single-row
    aggregates; a window over that handful of rows attaches the fact total.
    """
    parts = [report(star).agg(F.sum(column).cast(REVENUE).alias("report_total"))
             .select(F.lit(name).alias("report_name"), "report_total")
             for name, (report, column) in ROLLUP_REPORTS.items()]
    fact_total = (_fact(star, "total_revenue").agg(F.sum("total_revenue").cast(REVENUE).alias("report_total"))
                  .select(F.lit(None).cast("string").alias("report_name"), "report_total"))
    rows = reduce(DataFrame.unionByName, parts + [fact_total])
    everything = Window.partitionBy(F.lit(0))
    with_total = rows.withColumn(
        "fact_total", F.max(F.when(F.col("report_name").isNull(), F.col("report_total"))).over(everything))
    return (with_total.filter(F.col("report_name").isNotNull())
            .select("report_name", "report_total", "fact_total",
                    F.col("report_total").eqNullSafe(F.col("fact_total")).alias("matches")))


def customer_lifetime_revenue(star) -> DataFrame:
    """Per customer of the fact: rentals, revenue, first and last rental date; most revenue first.

    The fact is reduced to one row per customer key (with the date range as
    min/max of ``date_key``) before the customer dimension is joined.
    """
    per_customer = (_fact(star, "customer_key", "date_key", "total_rental", "total_revenue")
                    .groupBy("customer_key")
                    .agg(F.sum("total_rental").cast("long").alias("total_rentals"),
                         F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
                         F.min("date_key").alias("_first"), F.max("date_key").alias("_last")))
    customers = star.tables["dim_customer"].select("customer_key", "customer_id", "customer_name")
    return (per_customer.join(customers, "customer_key")
            .select("customer_id", "customer_name", "total_rentals", "total_revenue",
                    date_of_key(F.col("_first")).alias("first_rental_date"),
                    date_of_key(F.col("_last")).alias("last_rental_date"))
            .orderBy(F.col("total_revenue").desc(), F.col("customer_id")))


def customer_churn_by_month(star, days: int = 90) -> DataFrame:
    """Customers lost per month and store: no rental in the ``days`` after their last one.

    Customers whose ``days`` run past the end of the fact are still open and
    left out.  A last day at several stores counts at each.
    """
    dates = _dim(star, "dim_time", "date_key", "full_date", "year", "month_number")
    visits = _fact(star, "customer_key", "date_key", "store_key").distinct()
    last = visits.groupBy("customer_key").agg(F.max("date_key").alias("date_key"))
    end = _fact(star, "date_key").agg(F.max("date_key")).first()[0]
    covered = F.date_add("full_date", days) <= F.to_date(F.lit(str(end) if end else None), "yyyyMMdd")
    lost = last.join(dates, "date_key").filter(covered)
    return (lost.join(visits, ["customer_key", "date_key"])
            .join(_dim(star, "dim_store", "store_key", "store_id"), "store_key")
            .groupBy("year", "month_number", "store_id").agg(F.count("*").alias("lost_customers")))


def in_year(star, year: int):
    """The star with only the fact rows of one year; dimensions stay whole."""
    dated = F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231)
    return replace(star, tables={name: table.filter(dated) if name.startswith("fact_") else table
                                 for name, table in star.tables.items()})


#: Titles that are counted against as many others in one go.
TITLES_PER_BLOCK = 2048


def film_titles_rented_together(star, n: int = 10) -> DataFrame:
    """For each film title, the ``n`` other titles that most of its customers also rented.

    Each customer counts once per title, however many titles they rented.
    Titles are numbered in their order, so that ties fall to the first, and
    counted against each other in blocks (see :func:`top_partners`).
    """
    entries = _dim(star, "dim_film", "film_key", "film_title").filter("film_title IS NOT NULL")
    titles = assign_surrogate_keys(entries.select("film_title").distinct(), "title", ["film_title"], start=0)
    numbers = entries.join(titles, "film_title").select("film_key", "title")
    rented = _fact(star, "film_key", "customer_key").distinct().join(numbers, "film_key").select("title", "customer_key").distinct()
    customers = rented.groupBy("title").agg(F.count("*").alias("title_customers"))
    best = Window.partitionBy("item").orderBy(F.col("shared").desc(), "other")
    taken = (top_partners(rented, "customer_key", "title", n, TITLES_PER_BLOCK)
             .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n))
    return (taken.join(customers.join(titles, "title"), F.col("item") == F.col("title")).drop("title")
            .join(titles.select(F.col("title").alias("other"), F.col("film_title").alias("other_title")), "other")
            .select("film_title", "other_title", "place", F.col("shared").alias("shared_customers"), "title_customers"))
