"""Secret scans over a trigram inverted index.

Each rule is a regular expression.  What trigrams a match must contain is
derived from the expression (``trigrams``); a small index of just those
trigrams is built over the texts, its postings are intersected per rule, and
only the remaining candidates are read by the expression.  A rule that needs
no trigram reads every text.  All of it runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.expressions import let
from starforge.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of 24 characters or more is the same span as a whole run of that length.
    Rule("hex", r"[0-9a-f]{24,}"),
)

_KEY_NAME = r"(?:RSA |EC |DSA |OPENSSH |ENCRYPTED |PGP )?PRIVATE KEY(?: BLOCK)?-----"
_KEY_BREAK = r"(?:[ \t\r\n]|\\[nr])"
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\r\n\\]*+"

#: A private key from its header to its end mark.  Where the end mark is cut off, the key goes on
#: as long as its lines do: encryption headers, runs of base64, and a last short run that ends in
#: padding or with the text.  Marks quoted in prose have no such body and go alone.  The repeats are
#: possessive, so that long keys need no deep stack.
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_NAME}(?:(?:{_KEY_HEADER}|{_KEY_BREAK}|[A-Za-z0-9+/=>|*#\",']++)*+-----END {_KEY_NAME}"
    rf"|(?:{_KEY_BREAK}*+(?:{_KEY_HEADER}|[A-Za-z0-9+/]{{20,}}+=*+))++"
    rf"(?:{_KEY_BREAK}++[A-Za-z0-9+/]++(?:=++|(?![^ \t\r\n])(?![ \t\r\n]++[^ \t\r\n])))?+)?+")

#: Well-known key formats and private keys.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: What stands in a text in place of a secret.
REMOVED = "[removed]"

_CHUNK = 256
_KINDS, _KEY = "__secret_kinds", "__secret_key"


def _ends(lengths: Column) -> Column:
    """Running totals of an array, in chunks so that long arrays stay cheap."""
    def within(chunk: Column) -> Column:
        return F.aggregate(chunk, F.array().cast("array<int>"), lambda acc, n: F.concat(
            acc, F.array(n + F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)))))

    n_chunks = F.ceil(F.size(lengths) / _CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(n_chunks, F.lit(1))),
                         lambda i: within(F.slice(lengths, (i - 1) * _CHUNK + 1, _CHUNK)))
    shifted = lambda c: let(F.transform(c, lambda x: F.coalesce(F.get(x, F.size(x) - 1), F.lit(0))), lambda totals:
                            F.flatten(F.transform(c, lambda x, i: let(
                                F.aggregate(F.slice(totals, 1, i), F.lit(0), lambda a, b: a + b),
                                lambda before: F.transform(x, lambda n: n + before)))))
    return let(chunks, shifted)


def spans(text: Column, rule: Rule) -> Column:
    """All matches of a rule: array of (kind, start, end) in code points, end exclusive.

    Matches are leftmost and do not overlap; those that are too short are
    dropped afterwards.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches

    def place(found: Column, groups: Column) -> Column:
        between = F.split(text, rule.pattern, -1)
        steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.length(a) + F.length(b))
        return let(_ends(steps), lambda ends: F.filter(F.transform(found, lambda m, i: F.when(
            F.length(F.get(groups, i)) >= rule.least, F.struct(
                F.lit(rule.kind).alias("kind"), (F.get(ends, i) - F.length(m)).alias("start"),
                F.get(ends, i).alias("end")))), lambda s: s.isNotNull()))

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.when(text.rlike(rule.pattern),
                  let(matches, lambda m: let(checked, lambda g: place(m, g)))).otherwise(none)


#: Values of letters alone are words, unless they are quoted or stand right after the sign, as in settings.
#: Names with a dot are code.
_RANDOM, _SETTING, _CODE_NAME = r"[0-9+/]|=$", r"""[:=]\S|["'][A-Za-z_.=-]+$""", r"^[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+\.?$"


def _redacted(text: Column, rule: Rule) -> Column:
    """The text with each match of a rule replaced by ``REMOVED``.

    An assignment stays if its value is a word or a name: "secret: patience".
    """
    secret = lambda m, g: (F.length(g) >= rule.least) & (
        (g.rlike(_RANDOM) | m.rlike(_SETTING)) & ~g.rlike(_CODE_NAME) if rule.kind == "assign" else F.lit(True))

    def fill(found: Column, groups: Column) -> Column:
        instead = F.zip_with(found, groups, lambda m, g: F.when(secret(m, g), REMOVED).otherwise(m))
        return F.array_join(F.zip_with(F.split(text, rule.pattern, -1), instead,
                                       lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    found = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    return F.when(text.rlike(rule.pattern), let(found(0), lambda m: let(found(rule.group), lambda g: fill(m, g)))
                  ).otherwise(text)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: one row (trigram, doc_id) where a text holds it."""
    held = let(F.lower("text"), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda x: F.contains(t, x)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that hold the trigrams of some rules: ``doc_id``, ``kinds``.

    Rules without mandatory trigrams are not listed; they read every text.
    """
    terms = [(t, r.kind, c, o, len(option)) for r in rules for c, clause in enumerate(trigram_query(r.pattern))
             for o, option in enumerate(sorted(map(sorted, clause))) for t in option]
    clauses = [(r.kind, len(trigram_query(r.pattern))) for r in rules]
    spark = docs.sparkSession
    # Both tables are as small as the list of rules.
    asked = F.broadcast(spark.createDataFrame(terms, "trigram string, kind string, clause int, option int, n int"))
    needed = F.broadcast(spark.createDataFrame(clauses, "kind string, n_clauses int"))
    options = (postings(docs, sorted({t[0] for t in terms})).join(asked, "trigram")
               .groupBy("doc_id", "kind", "clause", "option", "n").agg(F.count_distinct("trigram").alias("held"))
               .filter("held = n"))
    return (options.groupBy("doc_id", "kind").agg(F.count_distinct("clause").alias("n_held"))
            .join(needed, "kind").filter("n_held = n_clauses")
            .groupBy("doc_id").agg(F.collect_set("kind").alias(_KINDS)))


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    found = candidates(docs.select("doc_id", "text"), indexed).withColumnRenamed("doc_id", _KEY)
    return docs.join(found, docs["doc_id"].eqNullSafe(found[_KEY]), "left").drop(_KEY)


def _verify(rule: Rule) -> Column:
    """Whether a text must be read for a rule."""
    if trigram_query(rule.pattern):
        return F.coalesce(F.array_contains(_KINDS, rule.kind), F.lit(False))
    return F.lit(True)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Secrets of each document (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array of (start, rank, end, kind) in
    code points, end exclusive, sorted by start and then by the rule's rank
    in ``rules``.  Spans of different rules may overlap.  Texts without
    secrets, empty and null texts have an empty array.  Null and repeated keys
    keep one row per input row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def ranked(rank: int, rule: Rule) -> Column:
        return F.transform(F.when(_verify(rule), spans(F.col("text"), rule)).otherwise(none), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))

    found = [ranked(rank, rule) for rank, rule in enumerate(rules)]
    return _with_candidates(rows, rules).select("doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def remove_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REMOVED``; other columns stay as they are."""
    marked = _with_candidates(docs, rules)
    # Private keys go first: "secret: -----BEGIN ..." is also an assignment, which would take the header and leave the key.
    for rule in sorted(rules, key=lambda r: r.pattern != PRIVATE_KEY):
        marked = marked.withColumn("text", F.when(_verify(rule), _redacted(F.col("text"), rule))
                                   .otherwise(F.col("text")))
    return marked.drop(_KINDS)
