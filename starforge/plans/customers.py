"""Questions about people: who is registered twice, and who may not come back."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import date_of_key
from starforge.functions.text import fold_case_accents
from starforge.operators.components import smallest_linked
from starforge.sources.operational import Sources


def persons(src: Sources) -> DataFrame:
    """``customer_id`` and ``person_id`` of every renter.

    Renters with the same first and last name who share an e-mail address or a
    telephone number are one person, also through others; the person's id is the
    smallest of theirs.  Letter case, accents and outer spaces don't count, and
    a missing or blank value equals nothing.
    """
    def folded(column: str) -> Column:
        text = F.trim(column)
        return F.when(text != "", fold_case_accents(text)).alias(column)

    names = ["first_name", "last_name"]
    renters = (src.renter.join(src.address.select("address_id", "phone"), "address_id", "left")
               .select("customer_id", *[folded(c) for c in (*names, "email", "phone")]))
    links = []
    for contact in ("email", "phone"):
        known = renters.dropna(subset=[*names, contact])
        # A group is named by its smallest member, so that no name or address travels further.
        groups = known.groupBy(*names, contact).agg(F.min("customer_id").alias("least"), F.count("*").alias("n"))
        links.append(known.join(groups.filter("n > 1"), [*names, contact])
                     .select(F.col("customer_id").alias("member"), F.concat(F.lit(contact), "least").alias("shares")))
    linked = smallest_linked(links[0].union(links[1]))
    return (src.renter.select("customer_id").join(linked, F.col("customer_id") == F.col("member"), "left")
            .select("customer_id", F.coalesce("smallest", "customer_id").alias("person_id")))


def identity_merge(src: Sources, star) -> DataFrame:
    """Each renter's person, with the rentals and revenue of all the ids that the person has."""
    keys = star.tables["dim_customer"].select("customer_key", "customer_id")
    spent = (star.tables["fact_revenue"].groupBy("customer_key")
             .agg(F.sum("total_rental").alias("rentals"), F.sum("total_revenue").alias("revenue")).join(keys, "customer_key"))
    people = persons(src)
    sums = (people.join(spent, "customer_id", "left").groupBy("person_id")
            .agg(F.coalesce(F.sum("rentals"), F.lit(0)).alias("person_rentals"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("person_revenue")))
    return people.join(sums, "person_id").select("customer_id", "person_id", "person_rentals", "person_revenue")


#: Days with rentals, and days since the last one, are told apart by powers of two up to these.
MOST_VISITS, MOST_DAYS = 6, 9

#: Customers' worth of the overall share that a group's own share is mixed with.
PRIOR = 20


def _habits(days: DataFrame, start: _dt.date) -> DataFrame:
    """Each customer before ``start``: how often they came in the last year, and how long ago."""
    before = days.filter(F.col("day") < F.lit(start))
    level = lambda n, most: F.least(F.floor(F.log2(n + 1)), F.lit(most)).cast("int")
    return before.groupBy("customer_key").agg(
        level(F.count_if(F.col("day") >= F.add_months(F.lit(start), -12)), MOST_VISITS).alias("visits"),
        level(F.date_diff(F.lit(start), F.max("day")), MOST_DAYS).alias("idle"))


def _lost(days: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """The habits of customers before ``start``, and whether they stayed away from then to before ``end``."""
    came = days.filter(F.col("day").between(F.lit(start), F.lit(end - _dt.timedelta(1)))).select("customer_key").distinct()
    return (_habits(days, start).join(came.withColumn("came", F.lit(True)), "customer_key", "left")
            .select("customer_key", "visits", "idle", F.col("came").isNull().alias("was_lost")))


def churn_risk(star, quarter: _dt.date, learnt_from: list[_dt.date]) -> DataFrame:
    """The risk that each customer rents nothing in the quarter that starts at ``quarter``.

    Learned from earlier quarters (``learnt_from``, their first days): of the
    customers who came as often and as lately before them, the share who then
    stayed away.  Small groups lean towards the share of all.  Nothing from
    ``quarter`` on bears on a risk; ``was_lost`` tells what then happened.
    Returns ``customer_id``, ``risk`` and ``was_lost``.
    """
    days = (star.tables["fact_revenue"].select("customer_key", "date_key").distinct()
            .select("customer_key", date_of_key(F.col("date_key")).alias("day")))
    end = lambda start: (start + _dt.timedelta(93)).replace(day=1)
    known = days.filter(F.col("day") < F.lit(quarter))
    learnt = reduce(DataFrame.union, [_lost(known, start, end(start)) for start in learnt_from])
    groups = learnt.groupBy("visits", "idle").agg(F.count("*").alias("n"), F.count_if("was_lost").alias("lost"))
    n, lost = groups.agg(F.sum("n"), F.sum("lost")).first()
    overall = lost / n if n else 0.5
    share = (F.coalesce("lost", F.lit(0)) + PRIOR * overall) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return (_lost(days, quarter, end(quarter)).join(groups, ["visits", "idle"], "left")
            .join(star.tables["dim_customer"].select("customer_key", "customer_id"), "customer_key")
            .select("customer_id", share.alias("risk"), "was_lost"))
