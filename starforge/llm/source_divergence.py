"""How far the sources of each language differ in the words they use.

Within a language, every source has a smoothed share of each term of the
common vocabulary, and the distance of two sources is summed over all terms.
Most counts are small and equal, so it is not worked out term by term: terms
with the same counts everywhere are taken together, the vocabulary is put in an
order that brings equal counts next to each other, and each source's counts
become a column of runs.  For two sources the run boundaries are intersected;
each stretch between them is worked out once and multiplied by its length.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.components import stored

#: A share of one, in the whole numbers that shares are given in.
UNIT = 1_000_000_000

#: Counts held by one task at a time, while counting terms and while comparing sources.
HELD = 1_000_000

#: Columns that the vocabulary is ordered by: those of the sources with most counts.
ORDER_COLUMNS = 8

#: Keeps letters and all bytes outside ASCII, lower-cases A-Z and makes the rest spaces.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents holding it, per group, added up within the task."""
    found: dict[tuple, tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            # A row without a term notes the group, whether it has terms or not.
            terms = [None, *occurrences]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *occurrences.values()], pa.int64()),
                pa.array([0, *(documents[t] for t in occurrences)], pa.int64())],
                names=["lang", "source", "term", "n", "n_docs"])
        found.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            occurrences, documents = found.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().translate(_TERMS).split()
            occurrences.update(terms)
            documents.update(set(terms))
        if sum(len(occurrences) for occurrences, _ in found.values()) > HELD:
            yield from flush()
    yield from flush()


def shares(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """The smoothed shares of terms with these counts, exact for numbers of any size."""
    distinct, place = np.unique(counts, return_inverse=True)
    return np.array([1 + UNIT * (int(c) + 2) // (total + 2 * vocabulary) for c in distinct], np.int64)[place]


def run_columns(rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, lengths: np.ndarray,
                n_columns: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Run-length encode a sparse table of counts, its rows ordered so that equal counts meet.

    ``lengths`` says how many terms each row stands for.  Returns the first
    term of each row (and the end), and per column the rows at which its runs
    start and their counts.
    """
    heavy = np.argsort(-np.bincount(columns, minlength=n_columns), kind="stable")[:ORDER_COLUMNS]
    keys = np.zeros((len(heavy), len(lengths)), np.int64)
    for key, column in zip(keys, heavy):
        key[rows[columns == column]] = counts[columns == column]
    order = np.lexsort(keys[::-1])
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    by_column = np.argsort(columns, kind="stable")
    ends = np.searchsorted(columns[by_column], np.arange(n_columns + 1))
    runs = []
    for column in range(n_columns):
        cells = by_column[ends[column]:ends[column + 1]]
        dense = np.zeros(len(lengths), np.int64)
        dense[place[rows[cells]]] = counts[cells]
        starts = np.r_[0, np.flatnonzero(np.diff(dense)) + 1]
        runs.append((starts, dense[starts]))
    return np.r_[0, np.cumsum(lengths[order])], runs


def _pair_sums(key: tuple, groups: pa.Table, terms: pa.Table) -> pa.Table:
    """The distance of each two groups over one part of their language's vocabulary."""
    names = groups.column("source").combine_chunks()
    found: list[tuple[str, str, int]] = []
    if len(terms):
        cells = terms.column("counts").combine_chunks()
        flat = cells.flatten()
        rows = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
        first, runs = run_columns(rows, pc.index_in(flat.field("source"), names).to_numpy(), flat.field("n").to_numpy(),
                                  terms.column("n_terms").to_numpy(), len(names))
        totals, vocabulary = groups.column("total").to_pylist(), groups.column("vocabulary")[0].as_py()
        runs = [(starts, shares(counts, total, vocabulary)) for (starts, counts), total in zip(runs, totals)]
        for a, (starts_a, p) in enumerate(runs):
            for b, (starts_b, q) in enumerate(runs[:a]):
                bounds = np.union1d(starts_a, starts_b)
                here = p[np.searchsorted(starts_a, bounds, "right") - 1]
                there = q[np.searchsorted(starts_b, bounds, "right") - 1]
                length = np.diff(np.r_[first[bounds], first[-1]])
                found.append((a, b, int(((here - there) ** 2 // (here + there) * length).sum())))
    elif key[1].as_py() == 0:
        found = [(a, b, 0) for a in range(len(names)) for b in range(a)]
    a, b, value = zip(*found) if found else ((), (), ())
    named = lambda places: names.take(pa.array(places, pa.int64()))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "source": named(a),
                     "item": named(b), "value": pa.array(value, pa.int64())})


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * ({count} + 2)) DIV ({total} + 2 * vocabulary)")


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their words.

    Terms are runs of letters and of characters outside ASCII; only A-Z are
    lower-cased.  A language's vocabulary is the terms in at least
    ``least_documents`` of its documents.  With a term's share ``p`` (smoothed,
    in billionths) in one place and ``q`` in another, the term adds
    ``floor((p - q)^2 / (p + q))`` to their distance.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair``: the distance to each other source of the language, the
    farthest first.  Part ``term``: the ``top`` terms that the source uses more
    than its language does, by their share in that distance.  Equal values
    rank by item.

    Null texts, languages and sources are empty ones, repeated rows count
    again, and other columns are ignored.  Without rows there is no result; a
    language without a vocabulary has distances of 0.  The sources of one
    language must fit a task, as each is compared with each.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*text).mapInArrow(_counted, "lang string, source string, term string, n long, n_docs long")
    cells = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")),
                   "term-counts")
    terms = stored(cells.filter("term IS NOT NULL").groupBy("lang", "term")
                   .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("of_lang"),
                        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
                   .filter(F.col("n_docs") >= least_documents), "vocabulary")
    in_groups = terms.select("lang", "term", "of_lang", F.inline("counts"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("of_lang").alias("lang_total"))
    none = ["vocabulary", "lang_total", "total"]
    groups = stored(cells.filter("term IS NULL").select("lang", "source").join(langs, "lang", "left")
                    .join(in_groups.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .fillna(0, none), "source-totals")

    # Terms with equal counts in all sources count as one row that is as many terms long.
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("n_terms"))
    n_parts = (terms.agg(F.sum(F.size("counts"))).first()[0] or 0) // HELD + 1
    part = F.pmod(F.xxhash64("counts"), F.lit(n_parts)).cast("int").alias("part")
    spread = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(int(n_parts) - 1))))
    sums = (spread.groupBy("lang", "part").cogroup(alike.select("*", part).groupBy("lang", "part"))
            .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = sums.select("lang", "value", both.alias("pair")).select("lang", "pair.*", "value")

    p, q = F.col("p"), F.col("q")
    over = (in_groups.join(groups, ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"),
                    _share("of_lang", "lang_total").alias("q"))
            .filter(p > q).withColumn("value", F.expr("(p - q) * (p - q) DIV (p + q)")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    result = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return result(pairs.withColumn("rank", rank), "pair").unionByName(
        result(over.withColumn("rank", rank).filter(F.col("rank") <= top), "term"))
