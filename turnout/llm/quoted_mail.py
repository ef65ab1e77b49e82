"""Rebuild conversations from messages that quote each other.

Quoted lines start with one ">" per level.  Runs of lines on one level form passages.  A passage, each
of its paragraphs and each of its lines have the same hash in a quote and in the message that first
wrote them once case, spacing and punctuation are gone, which tells what a message replies to even if it
quotes only parts.  The conversation is then told in reply order from each message's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.components import connected_components
from turnout.session import materialize

MARKS = r"^((?:[ \t]*>)+)[ \t]?"


def _plain(text: Column) -> Column:
    """The words alone."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _units(lines: Column) -> Column:
    """Hash and length of a passage, its paragraphs and its lines, given the plain lines; the whole passage comes first."""
    whole = F.array_join(F.filter(lines, lambda x: x != ""), " ")
    paragraphs = F.transform(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda x: F.trim(F.translate(x, "\n", " ")))
    units = F.array_distinct(F.filter(F.concat(F.array(whole), paragraphs, lines), lambda x: x != ""))
    return F.transform(units, lambda x: F.struct(F.xxhash64(x).alias("h"), F.length(x).alias("n")))


def quoted_passages(messages: DataFrame) -> DataFrame:
    """(message_id, passage, level, body, units) from ``messages`` (message_id, text): runs of lines on one quote level."""
    lines = messages.select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\r?\n", -1)).alias("line", "body"))
    marks = F.regexp_extract("body", MARKS, 1)
    lines = lines.select("message_id", "line", F.regexp_count(marks, F.lit(">")).alias("level"), F.regexp_replace("body", MARKS, "").alias("body"))
    in_order = Window.partitionBy("message_id").orderBy("line")
    turn = (F.col("level") != F.lag("level", 1, -1).over(in_order)).cast("int")
    runs = lines.withColumn("turn", turn).withColumn("passage", F.sum("turn").over(in_order))
    passages = runs.groupBy("message_id", "passage").agg(
        F.first("level").alias("level"), F.array_sort(F.collect_list(F.struct("line", "body", _plain(F.col("body")).alias("plain")))).alias("lines"))
    return passages.select("message_id", "passage", "level", F.array_join("lines.body", "\n").alias("body"), _units(F.col("lines.plain")).alias("units"))


def _choose_original(quoted: DataFrame, units: DataFrame) -> DataFrame:
    """(message_id, reply_to): which of several equal originals each message answers.

    ``quoted`` has, per message, what it quotes on each level: ``levels``, an array of (level, unit, first
    writer, last writer) from the shallowest on.  The original whose own quotes are what the message
    quotes below it counts; failing that, one that agrees on the next level, then any.  Of several the
    latest earlier one counts, found in order of message_id without pairing originals and replies.
    """
    # Equal texts share their first writer, so quotes that are trimmed in different ways compare equal.
    below = lambda levels, top: F.transform(levels, lambda x: F.struct((x["level"] - top).alias("down"), x["original"].alias("text")))
    context = lambda deeper: (F.xxhash64(deeper).alias("all"), F.get(F.filter(deeper, lambda x: x["down"] == 1), F.lit(0))["text"].alias("next"))
    top = F.get("levels", F.lit(0))
    asked = quoted.select("mailbox", "message_id", top["unit"].alias("unit"), top["original"].alias("original"), (top["original"] < top["latest"]).alias("several"),
                          *context(below(F.slice("levels", F.lit(2), F.size("levels")), top["level"])), F.lit(False).alias("wrote"))
    open_ = asked.filter("several").drop("original", "several")
    same = F.col("u.mailbox").eqNullSafe(F.col("o.mailbox")) & (F.col("u.unit") == F.col("o.unit"))
    writers = (units.filter("level = 0").select("mailbox", "message_id", "unit").distinct().alias("u").join(open_.alias("o"), same, "left_semi")
               .join(quoted.select("message_id", "levels"), "message_id", "left")
               .select("mailbox", "message_id", "unit", *context(below(F.coalesce("levels", F.array().cast(quoted.schema["levels"].dataType)), F.lit(0))),
                       F.lit(True).alias("wrote")))
    latest = lambda *agree: F.last(F.when(F.col("wrote"), F.col("message_id")), ignorenulls=True).over(
        Window.partitionBy("mailbox", "unit", *agree).orderBy("message_id", "wrote").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = (writers.unionByName(open_).withColumn("any", latest()).withColumn("near", latest("next")).withColumn("full", latest("next", "all"))
              .filter("not wrote").select("message_id", F.coalesce("full", "near", "any").alias("reply_to")))
    return asked.filter("not several").select("message_id", F.col("original").alias("reply_to")).union(chosen)


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations without quotes, one row per message: thread_id, position, message_id, reply_to, level, body.

    ``messages`` has mailbox, message_id (a number that grows with time) and text.  A message replies to
    the sender of the longest passage, paragraph or line that it quotes on the shallowest level with a
    known one; among equal originals in the mailbox that with the same quotes counts, then the latest
    earlier one.  A part of a longer quote counts
    only if one text alone holds it, so greetings and signatures link nothing.  ``level`` is the deepest quote in the message.  ``thread_id`` is the smallest message id
    of the conversation and ``position`` counts from 0; replies come after what they answer.  A
    message without a known original starts a thread.  Null texts are empty; of rows that repeat a
    message_id one stays; rows without message_id are left out, as nothing can refer to them.
    """
    mail = (messages.filter("message_id is not null").groupBy("message_id")
            .agg(F.min(F.struct("mailbox", "text")).alias("m")).select("message_id", "m.*"))
    parts = materialize(quoted_passages(mail).join(mail.select("message_id", "mailbox"), "message_id"))
    units = parts.select("mailbox", "message_id", "level", "passage", F.get("units", F.lit(0)).alias("whole"), F.explode("units").alias("unit"))
    written = units.filter("level = 0").groupBy("mailbox", "unit").agg(
        F.min("message_id").alias("original"), F.max("message_id").alias("latest"), (F.min("whole") == F.max("whole")).alias("one_text"))
    met = (units.filter("level > 0").alias("q").join(written.alias("w"), F.col("q.mailbox").eqNullSafe(F.col("w.mailbox")) & (F.col("q.unit") == F.col("w.unit")))
           .filter("original < message_id and (q.unit = whole or one_text)")
           .groupBy("q.mailbox", "message_id", "level").agg(F.min(F.struct(-F.col("q.unit.n"), "passage", "q.unit", "original", "latest")).alias("best")))
    quoted = materialize(met.groupBy("mailbox", "message_id").agg(
        F.array_sort(F.collect_list(F.struct("level", "best.unit", "best.original", "best.latest"))).alias("levels")))
    replies = materialize(_choose_original(quoted, units))
    threads = connected_components(replies.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))
    own = parts.groupBy("message_id").agg(
        F.max("level").alias("level"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("passage", "body")))),
                                 lambda x: x["body"]), "\n").alias("body"))
    rows = (own.join(replies, "message_id", "left").join(threads.withColumnRenamed("node", "message_id"), "message_id", "left")
            .withColumn("thread_id", F.coalesce("root", "message_id")))
    place = F.row_number().over(Window.partitionBy("thread_id").orderBy("message_id")) - 1
    return rows.select("thread_id", place.alias("position"), "message_id", "reply_to", "level", F.trim(F.regexp_replace("body", r"^\n+|\n+$", "")).alias("body"))
