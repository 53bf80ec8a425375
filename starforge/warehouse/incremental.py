"""Refreshing a stored star so that it equals a full rebuild, at the cost of what changed.

*Dimensions* take the members that the sources have now: changed ones are
replaced under their old keys, new ones get keys above the highest, outdated ones
go.  A dimension without a difference is left alone.

*The fact* is corrected rather than rebuilt.  A load keeps two logs: the rental
rows and the payments behind the fact, in blocks of neighbouring rentals.  A
refresh looks up the rentals that new rows name, or whose copy, customer or
staff member now leads to other keys.  What these rentals added to the fact
before is taken out and what they add now is put in; only dates with a
difference are written.  Other fact rows keep their values and ids.

*Restarts.*  All this is worked out and written beside the live tables first,
then published in one step together with a note of the changes still to be
brought into the fact and the logs.  A refresh that stops before that step has
changed nothing; one that stops after it is finished by whatever works on the
warehouse next, and doing so twice does no harm.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import calendar_columns
from starforge.operators.joins import bounded_broadcast
from starforge.operators.keys import append_surrogate_keys
from starforge.plans import dimensions as D
from starforge.plans.audit import column_counts
from starforge.plans.facts import GRAINS, MEASURES, fact_combinations
from starforge.session import scratch_folder
from starforge.sources.operational import Sources
from starforge.warehouse import load
from starforge.warehouse.model import declared
from starforge.warehouse.store import Star, TableVersion, Warehouse, added_counts

LOGS = ("rental_log", "payment_log")

#: Rentals in whose neighbourhood a refresh looks for logged rows.
NEIGHBOURS = 1 << 10

#: Lookup table -> the column of a rental that it resolves.
LOOKUPS = {"copy_bridge": "inventory_id", "dim_customer": "customer_id", "staff_stores": "staff_id"}


# -- dimensions ----------------------------------------------------------------

def append_dimension_members(wh: Warehouse, name: str, candidates: DataFrame) -> tuple[TableVersion, int]:
    """Append the candidate rows not yet in live dimension ``name`` to its table.

    Existing rows are not rewritten and keep their keys.  Returns the table as
    it is now (to be published) and the number of appended rows.
    """
    current = wh.live_versions()[name]
    fresh = append_surrogate_keys(wh.read(current), candidates, D.KEY_COLUMNS[name], D.NATURAL_KEYS[name])
    appended = wh.append(current, declared(name, fresh.select(*current.column_names)))
    return appended, appended.n_rows - current.n_rows


def append_calendar_dates(wh: Warehouse, current: TableVersion, events: DataFrame, ts_column: str) -> TableVersion:
    """The calendar with rows for the dates of ``events`` it lacks; holiday marks stay."""
    existing = wh.read(current)
    known = bounded_broadcast(existing.select("full_date"), known_rows=current.n_rows)
    fresh = D.calendar_dates(events, ts_column).join(known, "full_date", "left_anti")
    if fresh.isEmpty():
        return current
    return wh.write_table("dim_time", existing.unionByName(fresh.select(*calendar_columns(F.col("full_date")))))


def _digest(rows: DataFrame) -> tuple:
    """Equal for equal rows in any order."""
    cells = [c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*cells).cast("decimal(38,0)"))).first())


def refreshed_dimension(wh: Warehouse, src: Sources, name: str, current: TableVersion) -> TableVersion:
    """Dimension ``name`` with the members of ``src``: known ones under their old keys, new ones above them."""
    key, natural = D.KEY_COLUMNS[name], D.NATURAL_KEYS[name]
    existing, members = wh.read(current), load.member_rows(wh, src, name)
    if _digest(members.select(*existing.drop(key).columns)) == _digest(existing.drop(key)):
        return current
    known = existing.select(key, *[F.col(c).alias(f"known_{c}") for c in natural])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in natural])
    kept = members.join(known, same).select(*existing.columns)
    fresh = append_surrogate_keys(existing, members, key, natural).select(*existing.columns)
    return wh.write_table(name, declared(name, kept.unionByName(fresh)))


def refreshed_dimensions(wh: Warehouse, src: Sources, live: dict[str, TableVersion]) -> dict[str, TableVersion]:
    """The dimensions and lookups that differ from the live ones."""
    with ThreadPoolExecutor(max_workers=len(load.MEMBERS)) as pool:
        found = dict(zip(load.MEMBERS, pool.map(lambda n: refreshed_dimension(wh, src, n, live[n]), load.MEMBERS)))
    lookups = load.write_lookups(wh, src, {**live, **found})
    for name, version in lookups.items():
        if _digest(wh.read(version)) == _digest(wh.read(live[name])):
            wh.drop([version])
        else:
            found[name] = version
    return {name: v for name, v in found.items() if v != live[name]}


# -- fact refresh ----------------------------------------------------------------

def _kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the scratch space: it is used several times."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _differing(old: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` whose rows are not the same in both tables."""
    signed = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    return signed.groupBy(*old.columns).agg(F.sum("sign").alias("sign")).filter("sign != 0").select(column).distinct()


def _rentals_led_elsewhere(wh: Warehouse, live: dict[str, TableVersion], changed: dict[str, TableVersion]) -> list[DataFrame]:
    """Ids of logged rentals whose copy, customer or staff member leads to other keys than before."""
    found = []
    for name in LOOKUPS.keys() & changed.keys():
        column = LOOKUPS[name]
        columns = [column, "customer_key"] if name == "dim_customer" else changed[name].column_names
        values = _differing(*(wh.read(v[name]).select(*columns) for v in (live, changed)), column)
        if not values.isEmpty():
            found.append(wh.read(live["rental_log"]).join(values, column, "left_semi").select("rental_id"))
    return found


def _near(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """``rows`` whose rental has a touched one among its neighbours.

    These are few numbers, which every task can hold, so that most logged rows
    are left out before the join with single rentals shuffles them.
    """
    place = F.expr(f"rental_id DIV {NEIGHBOURS}").alias("place")
    places = bounded_broadcast(touched.select(place).distinct(), count=True)
    return rows.withColumn("place", place).join(places, "place", "left_semi").drop("place")


def _fact_difference(wh: Warehouse, src: Sources, live: dict[str, TableVersion], changed: dict[str, TableVersion],
                     batch: dict[str, DataFrame]) -> DataFrame:
    """What the touched rentals add to the fact now, less what they added before, per fact key."""
    named = batch["rental_log"].select("rental_id", "block").union(batch["payment_log"].select("rental_id", "block"))
    elsewhere = _rentals_led_elsewhere(wh, live, changed)
    touched = _kept(reduce(DataFrame.union, elsewhere, named.select("rental_id")).distinct(), "touched-rentals")
    logged = {name: wh.read(live[name]) for name in LOGS}
    if not elsewhere:  # the new rows' blocks hold all that is needed
        blocks = [r["block"] for r in named.select("block").distinct().collect()]
        logged = {name: _near(rows.filter(F.col("block").isin(blocks)), touched) for name, rows in logged.items()}
    before = {name: rows.join(touched, "rental_id", "left_semi") for name, rows in logged.items()}
    after = {name: rows.unionByName(batch[name]) for name, rows in before.items()}
    keys, sides = GRAINS["store"], []
    for rows, versions, sign in ((before, live, -1), (after, {**live, **changed}, 1)):
        dims = wh.star_of({n: v for n, v in versions.items() if n.startswith("dim_") or n in LOOKUPS}).dims()
        of_side = src.replace(rental=rows["rental_log"], payment=rows["payment_log"])
        sides.append(fact_combinations(of_side, dims).select(
            *keys, (F.col("n_payments") * sign).alias("total_rental"), (F.col("amount") * sign).alias("total_revenue")))
    return _kept(_summed(sides[0].union(sides[1]), keys).filter("total_rental != 0 OR total_revenue != 0"), "fact-difference")


def _summed(rows: DataFrame, keys: list[str], *more) -> DataFrame:
    return rows.groupBy(*keys).agg(*more, F.sum("total_rental").alias("total_rental"),
                                   F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"))


def refresh_star(wh: Warehouse, src: Sources, new_rentals: DataFrame, new_payments: DataFrame,
                 reference_changed: bool = True, dated: DataFrame | None = None) -> Star:
    """Bring new rental and payment rows, and changes of the other tables, into the stored star.

    ``src`` supplies the other (reference) tables as they are now.  Payments
    whose rental has not arrived wait in the log and count once it does.  Rows
    that came before change nothing.  The star must have been loaded with
    ``keep_state``.  ``reference_changed=False`` spares the comparison of the
    reference tables, where they are known to be as at the last load.  The
    calendar gets the rental dates of ``dated``, by default the new rentals.
    """
    wh.finish()
    live = wh.live_versions()
    if not all(name in live for name in LOGS):
        raise ValueError(f"{wh.root} holds no refresh state for its fact; load the star with keep_state")
    changed = refreshed_dimensions(wh, src, live) if reference_changed else {}
    arrived = load.log_rows(src.replace(rental=new_rentals, payment=new_payments))
    with ThreadPoolExecutor(max_workers=len(arrived)) as pool:
        adding = dict(zip(arrived, pool.map(lambda item: wh.write_table(*item), arrived.items())))
    batch = {name: wh.read(v) for name, v in adding.items()}
    calendar = append_calendar_dates(wh, live["dim_time"], new_rentals if dated is None else dated, "rental_date")
    if calendar != live["dim_time"]:
        changed["dim_time"] = calendar
    if not changed and not any(v.n_rows for v in adding.values()):
        wh.drop(adding.values())
        return wh.star()
    difference = _fact_difference(wh, src, live, changed, batch)
    dates = [r["date_key"] for r in difference.select("date_key").distinct().collect()]
    replacing, emptied = {}, []
    if dates:
        keys, fact = GRAINS["store"], live["fact_revenue"]
        stored = wh.read(fact).filter(F.col("date_key").isin(dates))
        # Most dates are new to the fact: their rows are whole already.
        held = F.col("date_key").isin([r["date_key"] for r in stored.select("date_key").distinct().collect()])
        merged = _summed(stored.unionByName(difference.filter(held), allowMissingColumns=True), keys,
                         F.max("fact_id").alias("fact_id")).unionByName(difference.filter(~held), allowMissingColumns=True)
        new_id = F.monotonically_increasing_id() + F.lit((fact.counts["top_id"] or 0) + 1)
        replacing["fact_revenue"] = wh.write_table("fact_revenue", merged.filter("total_rental != 0").select(
            F.coalesce("fact_id", new_id).alias("fact_id"), *keys, *MEASURES))
        left = {r["date_key"] for r in wh.read(replacing["fact_revenue"]).select("date_key").distinct().collect()}
        emptied = [date for date in dates if date not in left]
        gone = stored.agg(*column_counts("fact_revenue", stored.columns)).first().asDict()
        counts = added_counts(added_counts(fact.counts, gone, -1), replacing["fact_revenue"].counts)
        changed["fact_revenue"] = replace(fact, counts=counts)
        summary = wh.read(live["fact_summary"])
        changed["fact_summary"] = wh.write_table("fact_summary", _summed(
            summary.unionByName(difference.select(*summary.columns)),
            ["date_key", "category_key", "store_key"]).filter("total_rental != 0"))
    wh.commit(changed, replacing=replacing, adding={n: v for n, v in adding.items() if v.n_rows}, emptied=emptied)
    return wh.star()


def refresh_all(wh: Warehouse, src: Sources) -> Star:
    """Refresh from whole extracts: rows that the logs hold already are left out first."""
    wh.finish()
    live = wh.live_versions()
    if not all(name in live for name in LOGS):
        return refresh_star(wh, src, src.rental, src.payment)
    latest = wh.read(live["rental_log"]).groupBy("rental_id").agg(F.max("last_update").alias("logged"))
    rentals = (src.rental.join(latest, "rental_id", "left").filter("logged IS NULL OR last_update > logged")
               .select(*src.rental.columns))
    payments = src.payment.join(wh.read(live["payment_log"]).select("payment_id"), "payment_id", "left_anti")
    # All rentals have their dates in the calendar, so there is no need to find the new ones again for it.
    return refresh_star(wh, src, rentals, payments.select(*src.payment.columns), dated=src.rental)
