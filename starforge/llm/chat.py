"""Multi-party dialogues from every speaker's point of view.

A dialogue of n speakers gives n training texts.  In each, one speaker is the
assistant whose words are learnt, and the others are users with names::

    <|im_start|>user name=ana
    Hello!<|im_end|>
    <|im_start|>assistant
    Hi Ana.<|im_end|>

In names, ``%``, ``|`` and line ends are written as ``%25``, ``%7C``, ``%0D`` and
``%0A``, so that no name can end its line or forge a turn.

A mask goes with each text: runs of characters, in order, that are learnt or
not.  What is learnt is what the assistant must write: its words and the end
mark, but not the line that hands it the turn.

Long dialogues come in segments of ``SEGMENT_TURNS`` turn numbers, so no task
holds a whole one.  A segment with more turns than that, such as one of turns
without a number, comes in parts of as many turns.  A dialogue's segments and
parts joined in order are its full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys

SEGMENT_TURNS = 256

START, END = "<|im_start|>", "<|im_end|>"


def _render(turn: Column, speaker: Column) -> Column:
    """One turn as (head, body, learnt)."""
    name = turn["speaker"]
    for char in "%|\r\n":  # a name stays on its line, makes no marks and is no other's
        name = F.replace(name, F.lit(char), F.lit(f"%{ord(char):02X}"))
    own = turn["speaker"] == speaker
    head = F.when(turn["system"], F.lit("system")).when(own, F.lit("assistant")).otherwise(
        F.concat(F.lit("user name="), name))
    return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
                    F.concat(turn["text"], F.lit(END + "\n")).alias("body"),
                    (own & ~turn["system"]).alias("learnt"))


def _in_parts(rows: DataFrame, given: DataFrame) -> DataFrame:
    """Add ``part``: 0, or where a segment has over ``SEGMENT_TURNS`` rows, their place in order divided by that.

    The rows are counted in ``given``, which may repeat them: that needs no texts.
    """
    def same(left: DataFrame, right: DataFrame) -> Column:
        return left["conv_id"].eqNullSafe(right["of"]) & (left["segment"] == right["in"])

    keys = [F.col("conv_id").alias("of"), F.col("segment").alias("in")]
    large = given.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") > SEGMENT_TURNS)
    if large.isEmpty():
        return rows.withColumn("part", F.lit(0).cast("long"))
    small = rows.join(large, same(rows, large), "left_anti").withColumn("part", F.lit(0).cast("long"))
    # The range bounds hold the start of a text only; the last column deals out turns that are equal to the letter.
    order = {"start": F.substring("text", 1, 64), "hash": F.xxhash64("text"), "at": F.monotonically_increasing_id()}
    placed = assign_surrogate_keys(rows.join(large, same(rows, large), "left_semi").withColumns(order), "place",
                                   ["conv_id", "segment", "turn", "speaker", *order])
    first = placed.groupBy(*keys).agg(F.min("place").alias("first"))
    part = F.floor((F.col("place") - F.col("first")) / SEGMENT_TURNS).alias("part")
    return small.unionByName(placed.join(first, same(placed, first)).select(*rows.columns, part))


def perspectives(turns: DataFrame, speaker: str = "role", system: tuple[str, ...] = ("system",)) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``speaker``, ``text``) for each speaker of each dialogue.

    Returns ``conv_id``, ``assistant`` (the speaker taken as assistant),
    ``segment``, ``part``, ``n_turns``, ``text``, ``mask`` (array of (n_chars, learnt)) and
    ``n_learnt`` (characters learnt in the segment, possibly 0).

    Speakers named in ``system`` give instructions: they stay system turns and
    have no rendering of their own, so a dialogue of theirs alone gives no row.
    Turns go by number, then speaker, then text; a turn repeated to the letter
    under the same number counts once.  A null speaker is called ``unknown``, a
    null text is empty, and turns without a number come in a last segment of
    their own, each as often as it was said.  Marks of
    the format inside a text are broken up by a space.  Other columns are ignored.
    """
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    who = F.coalesce(F.col(speaker).cast("string"), F.lit("unknown"))
    block = F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit((1 << 63) - 1))
    given = turns.select("conv_id", "turn", who.alias("speaker"), said.alias("text"), block.alias("segment"))
    rows = given.filter("turn IS NOT NULL").distinct().unionByName(given.filter("turn IS NULL")).withColumn(
        "system", F.col("speaker").isin(*system))
    segments = _in_parts(rows, given).groupBy("conv_id", "segment", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", "system"))).alias("turns"))
    speakers = rows.filter(~F.col("system")).select(F.col("conv_id").alias("of"), F.col("speaker").alias("assistant")).distinct()
    rendered = segments.join(speakers, segments["conv_id"].eqNullSafe(speakers["of"])).select(
        "conv_id", "assistant", "segment", "part", F.transform("turns", lambda t: _render(t, F.col("assistant"))).alias("parts"))
    mask = F.flatten(F.transform("parts", lambda p: F.array(
        F.struct(F.length(p["head"]).alias("n_chars"), F.lit(False).alias("learnt")),
        F.struct(F.length(p["body"]).alias("n_chars"), p["learnt"].alias("learnt")))))
    learnt = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.when(p["learnt"], F.length(p["body"])).otherwise(0))
    return rendered.select(
        "conv_id", "assistant", "segment", "part", F.size("parts").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        mask.alias("mask"), learnt.alias("n_learnt"))
