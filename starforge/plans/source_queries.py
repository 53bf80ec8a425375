"""Queries over the operational sources: previews, leaks and reconciliation.

These answer questions the star cannot, because they concern rows the star
drops: unpaid rentals, payments without a rental, and how money taken
compares with money in the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import bounded_broadcast
from starforge.plans.dimensions import customer_rows, film_entries, store_rows
from starforge.sources.operational import Sources, latest_rentals, payments_per_rental, unique_payments

REVENUE = "decimal(18,2)"


def customer_rental_detail(src: Sources, customers: DataFrame | None = None) -> DataFrame:
    """Each rental (paid or not) of a customer in the customer dimension, with the copy's film id."""
    customers = customers if customers is not None else customer_rows(src)
    customers = customers.select("customer_id", "customer_name", "email", "address", "city", "country")
    rentals = latest_rentals(src.rental).select("rental_id", "inventory_id", "customer_id")
    copies = src.inventory.select("inventory_id", "film_id")
    return (rentals.join(copies, "inventory_id", "inner")
            .join(customers, "customer_id", "inner")
            .select("customer_name", "email", "address", "city", "country", "rental_id", "film_id"))


def store_directory(src: Sources) -> DataFrame:
    """Stores with address, country, city and manager name (the store dimension without key)."""
    return store_rows(src).select("store_id", "address_name", "country_name", "city_name", "manager_name")


def film_title_key_lookup(src: Sources, film_dim: DataFrame | None = None) -> DataFrame:
    """Each rental's film resolved to every film entry holding its title.

    A title held by k entries gives k rows: the lookup by title alone is
    where shared titles multiply fact rows.
    """
    entries = film_dim if film_dim is not None else film_entries(src.film)
    entries = entries.select("film_title", "release_year", "rental_rate", "length")
    films = (src.film.select("film_id", F.col("title").alias("film_title"))
             .join(entries, "film_title", "inner"))
    rentals = latest_rentals(src.rental).select("rental_id", "inventory_id")
    copies = src.inventory.select("inventory_id", "film_id")
    return (rentals.join(copies, "inventory_id", "inner")
            .join(bounded_broadcast(films, count=True), "film_id", "inner")
            .select("rental_id", "film_title", "release_year", "rental_rate", "length"))


def manager_category_revenue(src: Sources, staff_id: int = 1) -> DataFrame:
    """For one store manager: revenue per category of their rentals, beside the draft total.

    ``revenue`` sums the manager's payments whose rental is one of their
    rentals in the category.  ``draft_sum`` is what joining payments to
    rentals through the staff member alone would give: all the manager's
    payments times their rentals in the category.  It is computed as the
    product of two aggregates, never as the quadratic join.  Empty unless
    the staff member manages some store.
    """
    is_manager = src.store.filter(F.col("manager_staff_id") == staff_id).select("manager_staff_id").distinct()
    rentals = (latest_rentals(src.rental).filter(F.col("staff_id") == staff_id)
               .join(is_manager, F.col("staff_id") == F.col("manager_staff_id"), "left_semi")
               .select("rental_id", "inventory_id"))
    film_categories = (src.inventory.select("inventory_id", "film_id")
                       .join(src.film.select("film_id"), "film_id", "inner")
                       .join(src.film_category.select("film_id", "category_id"), "film_id", "inner")
                       .select("inventory_id", "category_id"))
    staff_rentals = rentals.join(film_categories, "inventory_id", "inner").select("rental_id", "category_id")
    payments = unique_payments(src.payment.filter(F.col("staff_id") == staff_id)).select("rental_id", "amount")
    per_rental = payments.filter(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.sum("amount").alias("paid"))
    all_paid = payments.agg(F.sum("amount").alias("all_paid"))
    per_category = (staff_rentals.join(per_rental, "rental_id", "left")
                    .groupBy("category_id")
                    .agg(F.sum("paid").cast(REVENUE).alias("revenue"),
                         F.count(F.lit(1)).alias("n_rentals")))
    # Attach the single total to every category row: union the one-row total
    # with the per-category rows (one per category, a bounded set) and spread
    # it with a window, instead of a join on a constant.
    rows = per_category.select("category_id", "revenue", "n_rentals", F.lit(None).cast("decimal(20,2)").alias("all_paid"))
    total = all_paid.select(F.lit(None).cast("long").alias("category_id"), F.lit(None).cast(REVENUE).alias("revenue"),
                            F.lit(None).cast("long").alias("n_rentals"), F.col("all_paid").cast("decimal(20,2)"))
    spread = rows.unionByName(total).withColumn(
        "all_paid", F.max("all_paid").over(Window.partitionBy(F.lit(0))))
    return (spread.filter(F.col("n_rentals").isNotNull())
            .select("category_id", "revenue",
                    (F.col("all_paid") * F.col("n_rentals")).cast("decimal(38,2)").alias("draft_sum")))


def rental_latest_versions(src: Sources) -> DataFrame:
    """The current state of every rental: its latest version."""
    return latest_rentals(src.rental)


def unpaid_rentals(src: Sources) -> DataFrame:
    """Rentals that no payment names; they never reach the revenue fact."""
    paid = src.payment.select("rental_id").filter(F.col("rental_id").isNotNull())
    return (latest_rentals(src.rental).join(paid, "rental_id", "left_anti")
            .select("rental_id", "rental_date", "customer_id", "staff_id",
                    F.col("return_date").isNotNull().alias("returned")))


def orphan_payments(src: Sources) -> DataFrame:
    """Distinct payments with no rental id or an id that names no rental, with the reason."""
    known = src.rental.select("rental_id").distinct()
    payments = unique_payments(src.payment).select(
        "payment_id", "rental_id", "customer_id", "staff_id", "amount", "payment_date")
    unknown = (payments.filter(F.col("rental_id").isNotNull())
               .join(known, "rental_id", "left_anti")
               .withColumn("reason", F.lit("unknown_rental")))
    missing = payments.filter(F.col("rental_id").isNull()).withColumn("reason", F.lit("no_rental"))
    return missing.unionByName(unknown).select(
        "payment_id", "rental_id", "customer_id", "staff_id", "amount", "payment_date", "reason")


def payment_fact_reconciliation(src: Sources, fact: DataFrame) -> DataFrame:
    """One row comparing money taken with money in the final fact.

    Payments are counted once per ``payment_id``.  They and the rental rows are
    summed up per ``rental_id`` together, so no join has to hold or sort both:
    an id that a rental row bears is linked.
    """
    payments = unique_payments(src.payment.select("payment_id", "rental_id", "amount"))
    rows = (payments.select("rental_id", "amount", F.lit(1).alias("_payments"), F.lit(0).alias("_rentals"))
            .unionByName(src.rental.select("rental_id", F.lit(None).cast("decimal(5,2)").alias("amount"),
                                           F.lit(0).alias("_payments"), F.lit(1).alias("_rentals"))))
    per_rental = rows.groupBy("rental_id").agg(
        F.sum("amount").alias("amount"), F.sum("_payments").alias("_payments"), F.max("_rentals").alias("_rentals"))
    linked = F.col("rental_id").isNotNull() & (F.col("_rentals") == 1)
    money = per_rental.agg(
        F.sum("amount").cast(REVENUE).alias("payments_total"),
        F.sum(F.when(linked, F.col("amount"))).cast(REVENUE).alias("linked_total"),
        F.lit(None).cast(REVENUE).alias("fact_total"),
        F.lit(None).cast("long").alias("fact_rentals"),
        F.count_if(linked & (F.col("_payments") > 0)).cast("long").alias("paid_rentals"),
        F.coalesce(F.sum(F.when(~linked, F.col("_payments"))), F.lit(0)).cast("long").alias("unlinked_payments"),
    )
    in_fact = fact.agg(
        F.lit(None).cast(REVENUE).alias("payments_total"),
        F.lit(None).cast(REVENUE).alias("linked_total"),
        F.sum("total_revenue").cast(REVENUE).alias("fact_total"),
        F.sum("total_rental").cast("long").alias("fact_rentals"),
        F.lit(None).cast("long").alias("paid_rentals"),
        F.lit(None).cast("long").alias("unlinked_payments"),
    )
    # Two single-row aggregates merged column by column: no join needed.
    return money.unionByName(in_fact).agg(*[F.max(c).alias(c) for c in money.columns])


def store_inventory_turnover(src: Sources) -> DataFrame:
    """Rentals per physical copy, per store owning the copies and calendar month.

    ``copies`` counts the store's inventory rows, ``rentals`` the distinct
    rentals (latest versions) of those copies in the month, and
    ``rentals_per_copy`` their ratio.  Months without rentals are absent.
    """
    copies = src.inventory.select("inventory_id", "store_id")
    stock = copies.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    rentals = latest_rentals(src.rental, ["rental_date", "inventory_id"])
    monthly = (rentals.join(copies, "inventory_id", "inner")
               .groupBy("store_id", F.year("rental_date").cast("int").alias("year"),
                        F.month("rental_date").cast("int").alias("month_number"))
               .agg(F.count(F.lit(1)).alias("rentals")))
    return (monthly.join(bounded_broadcast(stock, count=True), "store_id")
            .select("store_id", "year", "month_number", "copies", "rentals",
                    (F.col("rentals") / F.col("copies")).cast("double").alias("rentals_per_copy"))
            .orderBy("store_id", "year", "month_number"))


def late_return_report(src: Sources) -> DataFrame:
    """Returned rentals and those returned after the film's rental duration, per store and month.

    A rental (latest version) is late when ``return_date`` falls after
    ``rental_date`` plus ``rental_duration`` days of its copy's film.  The
    store is that of the staff member who made the rental; the month is the
    rental's.  Rentals with a broken copy, film or staff chain drop.
    """
    rentals = (latest_rentals(src.rental, ["rental_date", "inventory_id", "staff_id", "return_date"])
               .filter(F.col("return_date").isNotNull()))
    films = (src.inventory.select("inventory_id", "film_id")
             .join(src.film.select("film_id", "rental_duration"), "film_id", "inner")
             .select("inventory_id", "rental_duration"))
    staff = bounded_broadcast(src.staff.select("staff_id", "store_id"), count=True)
    due = F.col("rental_date") + F.make_interval(days=F.col("rental_duration"))
    late = F.col("return_date") > due
    return (rentals.join(films, "inventory_id", "inner").join(staff, "staff_id", "inner")
            .groupBy("store_id", F.year("rental_date").cast("int").alias("year"),
                     F.month("rental_date").cast("int").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("returned"), F.count_if(late).alias("late"))
            .select("store_id", "year", "month_number", "returned", "late",
                    (F.col("late") / F.col("returned")).cast("double").alias("late_share"))
            .orderBy("store_id", "year", "month_number"))


def film_category_bridge_audit(src: Sources, film_dim: DataFrame | None = None) -> DataFrame:
    """How the film-to-category bridge and title lookups multiply revenue, per film shape.

    Each film is classed by its number of existing categories ('no_category',
    'one_category', 'several_categories').  Per class: ``n_films``,
    ``shared_title_films`` (films whose title is held by several film
    entries), ``paid_revenue`` (distinct payments of the films' latest
    rentals) and ``fact_revenue`` (what those payments become at the
    date x category x film grain: each amount once per category and per
    entry sharing the title; films without a category contribute nothing).
    """
    entries = film_dim if film_dim is not None else film_entries(src.film)
    per_title = entries.groupBy("film_title").agg(F.count(F.lit(1)).alias("n_entries"))
    categories = (src.film_category.join(src.category.select("category_id"), "category_id", "left_semi")
                  .groupBy("film_id").agg(F.count(F.lit(1)).alias("n_categories")))
    rentals = latest_rentals(src.rental, ["inventory_id"]).select("rental_id", "inventory_id")
    paid = (rentals.join(payments_per_rental(src.payment), "rental_id", "inner")
            .join(src.inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
            .groupBy("film_id").agg(F.sum("amount").alias("paid")))
    films = (src.film.select("film_id", F.col("title").alias("film_title"))
             .join(per_title, "film_title", "left")
             .join(categories, "film_id", "left")
             .join(paid, "film_id", "left")
             .select("film_id", F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
                     F.coalesce("n_categories", F.lit(0)).alias("n_categories"), "paid"))
    shape = (F.when(F.col("n_categories") == 0, F.lit("no_category"))
             .when(F.col("n_categories") == 1, F.lit("one_category"))
             .otherwise(F.lit("several_categories")))
    multiplied = F.col("paid") * F.col("n_categories") * F.col("n_entries")
    return (films.groupBy(shape.alias("category_shape"))
            .agg(F.count(F.lit(1)).alias("n_films"),
                 F.count_if(F.col("n_entries") > 1).alias("shared_title_films"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast(REVENUE).alias("paid_revenue"),
                 F.coalesce(F.sum(multiplied), F.lit(0)).cast(REVENUE).alias("fact_revenue"))
            .orderBy("category_shape"))


def payment_timing_report(src: Sources) -> DataFrame:
    """Days from rental to payment, per store of the rental's staff member and rental month.

    Over distinct payments whose rental exists (latest version): the lag is
    ``payment_date`` minus ``rental_date`` in calendar days, negative when
    the payment precedes its rental.  Per (store_id, year, month_number):
    ``n_payments``, ``early_payments`` (lag below zero), ``same_day_payments``,
    ``avg_lag_days`` and ``max_lag_days``.  Rentals whose staff member is
    unknown drop.
    """
    rentals = latest_rentals(src.rental, ["rental_date", "staff_id"]).select("rental_id", "rental_date", "staff_id")
    payments = (unique_payments(src.payment).filter(F.col("rental_id").isNotNull())
                .select("rental_id", "payment_date"))
    staff = bounded_broadcast(src.staff.select("staff_id", "store_id"), count=True)
    lag = F.datediff(F.to_date("payment_date"), F.to_date("rental_date"))
    return (payments.join(rentals, "rental_id", "inner").join(staff, "staff_id", "inner")
            .withColumn("lag", lag)
            .groupBy("store_id", F.year("rental_date").cast("int").alias("year"),
                     F.month("rental_date").cast("int").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.count_if(F.col("lag") < 0).alias("early_payments"),
                 F.count_if(F.col("lag") == 0).alias("same_day_payments"),
                 F.avg("lag").cast("double").alias("avg_lag_days"),
                 F.max("lag").cast("int").alias("max_lag_days"))
            .orderBy("store_id", "year", "month_number"))
