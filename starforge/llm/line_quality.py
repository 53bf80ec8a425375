"""Line-first cleaning: judge lines, drop the bad ones, reject what loses too much.

Each line with a word is held against three rules, without Python code:

* punctuation: as many marks (``# * $ % & < > !``) as half its words, those of
  Markdown, formulas and code aside;
* navigation: short items between separators (``| > » › • ·``), or one menu item alone;
* boilerplate: a line that is, for the most part, phrases of licences,
  cookie notices and page furniture.  Prose may hold such a phrase.

In scripts without spaces each letter counts as a word, or a quarter of one between
separators.

A document is rejected if it is too short, repeats itself too much, says too
many words twice in a row, or keeps less than ``min_kept`` of its characters once the failing lines are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.expressions import SPACE, let, words

#: Phrases of lines that belong to a page or a licence, not to its text.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use",
               "terms of service", "terms and conditions", "subscribe to our newsletter", "sign up for",
               "enable javascript", "click here", "skip to content", "back to top", "share this",
               "licensed under", "powered by")

#: Lines that are a link of a page's menu and no more, in English, German, French and Spanish.
MENU_ITEMS = (
    "home", "about", "about us", "contact", "contact us", "log in", "login", "sign up", "menu", "read more",
    "related articles", "related posts", "site map", "sitemap", "startseite", "über uns", "kontakt", "impressum",
    "datenschutz", "anmelden", "mehr lesen", "ähnliche artikel", "accueil", "à propos", "nous contacter",
    "mentions légales", "se connecter", "lire la suite", "articles similaires", "inicio", "sobre nosotros", "contacto",
    "aviso legal", "iniciar sesión", "leer más", "artículos relacionados")

#: Notices about cookies and rights in those languages.
_NOTICES = (
    r"(?:(?:by )?click(?:ing)? (?:below|here|accept) to )?accept (?:all |our )?cookies",
    r"(?:(?:diese|unsere) (?:web)?s(?:ei|i)te|wir) (?:verwendet|verwenden|nutzt|nutzen) cookies", "alle rechte vorbehalten",
    r"(?:ce site|nous) utilis(?:e|ons) des cookies", "tous droits réservés",
    r"(?:este sitio(?: web)? utiliza|utilizamos) cookies", "todos los derechos reservados")

#: Marks that belong to Markdown, formulas or code: headings, emphasis, items, operators, quoted lines.
_NOTATION = (r"^\s*#{1,6}(?=\s)|^\s*[*>](?=\s)|\*\*?(?=[^*\s][^*]*\*)|(?<=[^*\s])\*\*?|<<|>>|&&|\|\||[-=]>|!=|(?<=[(\s])!(?=\w)"
             r"|\$(?=[^$\s][^$]*\$)|(?<=[^$\s])\$(?=[\s.,;:)]|$)")

#: A row of a Markdown table.
_TABLE_ROW = r"^\s*\|.*\|\s*$"

#: The phrases with the words that usually stand around them.
_IN_FULL = "(?i)" + "|".join((
    r"(?:(?:copyright|©|\(c\))[^.!?]{0,60}[.,]? *)?all rights reserved",
    r"(?:this [\w-]+ is )?licensed under(?: (?:the|an?))?(?: [\w.-]+){0,6}? (?:licen[cs]e|cc by[\w-]*)(?:,? version [\d.]+)?",
    r"(?:please )?enable javascript(?: to \w+ (?:this|the|our) \w+)?", r"(?:proudly )?powered by",
    r"click here(?: (?:to|for) \w+ \w+)?", r"share this(?: (?:article|page|post|story))?(?: (?:on|via|with) \w+)?",
    r"sign up for(?: (?:our|the|free|weekly|daily))*(?: (?:newsletters?|updates|alerts))?", *_NOTICES, *BOILERPLATE))

#: Letters of scripts without spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: Two lines of which the second goes on with a sentence of the first: text wrapped at a width.
_WRAPPED_CHARS, _OPEN_END, _GOES_ON = 40, r"[\p{L}\p{N},;-]\s*$", r"^\s*\p{Ll}"

WINDOW = 8


def _count(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def line_fails(line: Column, before: Column | None = None) -> Column:
    """Whether a line with a word fails one of the three rules; ``before`` is the line above it."""
    spaced = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    marks = _count(line, "#*$%&<>!|»›•·")

    def too_many(n: Column) -> Column:
        # A dot between letters belongs to a word: "col·lecció", "约翰·史密斯".
        dots = F.regexp_count(line, F.lit(r"(?<=\p{L})·(?=\p{L})"))
        letters = F.regexp_count(line, F.lit(_UNSPACED))
        separators = _count(line, "|>»›•·") - dots
        return (n - dots >= 3) & ((2 * (n - dots) >= spaced + letters) | (
            (4 * (n - dots) >= spaced + letters / 4) & (separators >= 3)))

    boilerplate = line.rlike("(?iu)" + "|".join((*BOILERPLATE, *_NOTICES))) & (
        2 * F.length(F.trim(F.regexp_replace(line, _IN_FULL, ""))) <= F.length(F.trim(line)))
    if before is not None:
        boilerplate &= ~F.coalesce((F.length(before) >= _WRAPPED_CHARS) & before.rlike(_OPEN_END) & line.rlike(_GOES_ON), F.lit(False))
    menu_item = (F.length(line) <= 40) & F.lower(F.regexp_replace(line, r"^[^\p{L}]+|[^\p{L}]+$", "")).isin(*MENU_ITEMS)
    plain = _count(F.regexp_replace(line, _NOTATION, ""), "#*$%&<>!|»›•·")
    noisy = F.when(marks >= 3, ~line.rlike(_TABLE_ROW) & let(plain, lambda n: (n >= 3) & too_many(n)))
    return F.coalesce(noisy, F.lit(False)) | boilerplate | menu_item


def _repeat_words(found: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that the text holds twice or more."""
    both = lambda a, step: F.zip_with(a, F.slice(a, step + 1, F.greatest(F.size(a), F.lit(1))),
                                      lambda x, y: F.xxhash64(x, y))

    def covered(at: Column) -> Column:
        # The windows' starts in order: each covers what the next one doesn't.
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda acc, p: F.struct(
            (acc["n"] + p + WINDOW - F.greatest(acc["end"], p)).alias("n"), (p + WINDOW).alias("end")))["n"]

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(F.transform(s, lambda x, i: F.when(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])), lambda i: i.isNotNull())
        return covered(F.sort_array(let(placed, again)))

    hashes = let(F.transform(found, lambda w: F.xxhash64(w)), lambda a: let(both(a, 1), lambda b: let(
        both(b, 2), lambda c: both(c, 4))))
    windows = F.slice(hashes, 1, F.size(found) - (WINDOW - 1))
    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeated(w)))
    return F.when(F.size(found) <= WINDOW, 0).otherwise(counted)


def judge(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, min_kept: float = 0.7,
          max_stutter: float = 0.3, extra: tuple[str, ...] = ()) -> DataFrame:
    """Judge each document by its lines.

    Adds to ``docs``' ``doc_id`` and ``text``: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer
    than ``min_words`` words, or over ``max_repeat_percent`` of them in
    repeated windows of eight words), ``clean_text`` (the lines that pass),
    ``kept_share``, ``stutters`` (over ``max_stutter`` of the words equal the
    word before) and ``kept``.  Columns named in ``extra`` come along.

    A null or empty text has no words and is rejected.  Rows are judged one by
    one, so null and repeated keys stay as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: a == b),
                        lambda same: same)).alias("n_stutter")))
    of_lines = let(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join(x, "")).alias("line_chars"),
        F.filter(x, lambda line, i: ~line_fails(line, F.get(x, i - 1))).alias("passed")))
    measured = docs.select("doc_id", "text", *extra, of_words.alias("w"), of_lines.alias("l"),
                           _count(text, "#*$%&|<>").alias("n_symbols"))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stutters = F.col("w.n_stutter") > max_stutter * F.col("w.n_words")
    share = F.length(F.array_join("l.passed", "")) / F.greatest(F.col("l.line_chars"), F.lit(1))
    return (measured.select("doc_id", "text", *extra, "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines",
                            "w.n_repeat_words", F.array_join("l.passed", "\n").alias("clean_text"),
                            share.alias("kept_share"), stutters.alias("stutters"))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("stutters") & (F.col("kept_share") >= min_kept)))


def clean(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that :func:`judge` keeps, without their failing lines.

    A document without a failing line keeps its text to the letter.  All other
    columns stay as they are, but ``n_chars`` follows the text if it exists.
    """
    rows = docs.select("doc_id", "text", F.struct(F.lit(0), *(_quoted(c) for c in docs.columns if c != "text")).alias("row"))
    judged = judge(rows, extra=("row",), **limits)
    text = F.when(F.col("kept_share") < 1, F.col("clean_text")).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    values = [changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]
    # A filter on "kept" would be pushed down and measure every text twice.
    return judged.select(F.explode(F.when(F.col("kept"), F.array(F.struct(*values)))).alias("row")).select("row.*")


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
