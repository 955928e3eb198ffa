"""Conversations rebuilt from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` marks, one more for
each time it was quoted before. Every message is cut into passages of one quote
level. What it quotes is looked up, by hashes of the normalised text, among what
earlier messages wrote themselves: each passage, all passages of the level
together, these with what they quoted in turn, and single lines, as replies often
repeat only part of a passage. Greetings and signatures are written by many, so what
the fewest have written decides, and of its writers the latest before the reply. If nobody wrote what is quoted at the first level, the
answered message is missing and the next level names the one before it.
Following these links to the first message gives conversations in reply order,
each text stored once, without quotes.

All work is done by built-in DataFrame functions. Writers and quoters of a
passage are sorted into one sequence, in which every quoter sees the last writer
before it, so a passage that countless messages share never multiplies rows. The
sequence is cut into ranges of equal size, so it does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terminus.llm.words import let
from terminus.operators.stage import stage

# A line's quote marks: each may follow spaces, one space may follow the last.
MARKS = r"^(?:[ \t]*>)+ ?"
# A line of a longer passage names a message only if at most this many have written it; whole passages always do.
LINE_WRITERS = 10


def passages(text: Column) -> Column:
    """Array of ``level``, ``text`` and ``lines`` for each run of lines with one quote level, in order.

    ``lines`` are the run's lines without white space and in lower case, so that
    re-wrapped passages still match when they are joined. Lines without text end
    a passage and belong to none.
    """
    def line(value: Column) -> Column:
        return let(F.length(F.regexp_extract(value, MARKS, 0)), lambda marks: let(
            F.rtrim(F.substr(value, marks + 1)), lambda rest: F.struct(
                F.length(F.regexp_replace(F.left(value, marks), "[^>]", "")).alias("level"), rest.alias("text"),
                F.lower(F.regexp_replace(rest, r"\s+", "")).alias("plain"))))

    def cut(lines: Column) -> Column:
        blank = lambda i: F.coalesce(F.get(lines, i).text == "", F.lit(True))
        starts = F.filter(F.sequence(F.lit(0), F.size(lines)), lambda i: ~blank(i) & (
            blank(i - 1) | ~F.get(lines, i).level.eqNullSafe(F.get(lines, i - 1).level)) | blank(i) & ~blank(i - 1))
        return let(starts, lambda s: F.filter(
            F.transform(s, lambda at, k: let(
                F.slice(lines, at + 1, F.coalesce(F.get(s, k + 1), F.size(lines)) - at), lambda run: F.struct(
                    F.get(lines, at).level.alias("level"), F.array_join(run.text, "\n").alias("text"), run.plain.alias("lines")))),
            lambda p: F.trim(p.text) != ""))

    normal = F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n")
    return let(F.transform(F.split(normal, "\n"), line), cut)


def quote_keys(parts: Column) -> Column:
    """Array of ``level``, ``key`` and ``part`` by which a message's passages are recognised when they are quoted.

    Each level has the keys of its passages, of all of them together, of these
    with all passages of the next level, and of single lines, which are marked as ``part``.
    """
    def keys(level: Column) -> Column:
        at = lambda n: F.filter(parts, lambda p: p.level == n)
        joined = lambda found: F.transform(found, lambda p: F.array_join(p.lines, ""))
        named = lambda texts, part: F.transform(F.filter(texts, lambda text: text != ""), lambda text: F.struct(
            level.alias("level"), F.unhex(F.md5(text)).alias("key"), F.lit(part).alias("part")))

        def of(texts: Column, quoted: Column) -> Column:
            whole = F.array_join(texts, "")
            return F.array_distinct(F.concat(texts, F.array(whole), F.when(
                quoted != "", F.array(F.concat(whole, F.lit("\0"), quoted))).otherwise(F.array().cast("array<string>"))))

        return let(F.struct(joined(at(level)).alias("texts"), F.array_join(joined(at(level + 1)), "").alias("quoted")),
                   lambda x: let(of(x.texts, x.quoted), lambda found: F.concat(
                       named(found, False), named(F.array_except(F.flatten(at(level).lines), found), True))))

    return F.flatten(F.transform(F.array_distinct(parts.level), keys))


def last_writers(keys: DataFrame) -> DataFrame:
    """at, level, part, writer and writers of every quoted key that an earlier message wrote.

    ``keys`` has key, level (0 for what a message wrote itself), part and at (a message's
    place in time). ``writer`` is the last place before ``at`` where the key was
    written, ``writers`` how often it was until then.
    """
    # A message's own writing comes after its quotes, which therefore never find it.
    ranges = stage(keys.repartitionByRange("key", "at", F.col("level") == 0)
                   .withColumn("range", F.spark_partition_id()), "passage-ranges")
    wrote = F.when(F.col("level") == 0, F.col("at"))
    so_far = (Window.partitionBy("range", "key").orderBy("at", F.col("level") == 0)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Only the first and last key of a range can go on in another one.
    ends = (ranges.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
            .select(F.explode(F.array("low", "high")).alias("key")).distinct())
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.join(F.broadcast(ends), "key").groupBy("range", "key").agg(F.max(wrote).alias("w"), F.count(wrote).alias("n"))
              .select("range", "key", F.max("w").over(earlier).alias("earlier_writer"), F.sum("n").over(earlier).alias("earlier_writers")))
    return (ranges.withColumns({"writer": F.max(wrote).over(so_far), "writers": F.count(wrote).over(so_far)})
            .where("level > 0").join(F.broadcast(before), ["range", "key"], "left")
            .select("at", "level", "part", F.coalesce("writer", "earlier_writer").alias("writer"),
                    (F.col("writers") + F.coalesce("earlier_writers", F.lit(0))).alias("writers"))
            .where("writer IS NOT NULL"))


def link_replies(messages: DataFrame) -> DataFrame:
    """message_id, sent, text (without quotes) and parent of every message.

    ``messages`` has message_id, sent (any order of time) and text. The parent is
    an earlier message that wrote what is quoted at the lowest level at which
    there is one: of all keys of that level the one with the fewest writers
    decides, then how many keys name a message, then the later one. It is null if
    nothing quoted was written before. Rows that repeat an id count once, with any
    one of their texts; rows without an id are left out.
    """
    once = messages.select("message_id", "sent", "text").where("message_id IS NOT NULL").dropDuplicates(["message_id"])
    own = lambda parts: F.array_join(F.transform(F.filter(parts, lambda p: p.level == 0), lambda p: p.text), "\n\n")
    parted = stage(once.select("message_id", "sent", let(passages(F.col("text")), lambda parts: F.struct(
        own(parts).alias("text"), quote_keys(parts).alias("keys"))).alias("m")).select("message_id", "sent", "m.*"), "passages")
    keys = parted.select(F.struct("sent", "message_id").alias("at"), F.explode("keys").alias("k")).select("at", "k.*")
    named = (last_writers(keys).where(~F.col("part") | (F.col("writers") <= LINE_WRITERS)).groupBy(F.col("at.message_id").alias("message_id"), "level", "writer")
             .agg(F.min("writers").alias("writers"), F.count("*").alias("votes")))
    parents = named.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), -F.col("writers"), "votes", "writer")).alias("best"))
    return (parted.join(parents, "message_id", "left")
            .select("message_id", "sent", "text", F.col("best.writer.message_id").alias("parent")))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order: conversation_id, depth, message_id, parent, sent and text.

    A conversation is named after its first message, which has depth 0. Every
    round doubles the stretch of replies that is known, so a thread of a million
    replies needs twenty rounds, and only replies that have not reached their
    first message yet take part in the next one.
    """
    linked = stage(link_replies(messages), "replies")
    columns = ["message_id", "top", "depth"]
    first = linked.where("parent IS NULL").select("message_id", F.col("message_id").alias("top"), F.lit(0).cast("long").alias("depth"))
    moving = linked.where("parent IS NOT NULL").select("message_id", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth"))
    settled = moving.limit(0)
    while not moving.isEmpty():
        above = settled.unionByName(moving).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        joined = stage(moving.join(above, "top", "left"), "threads")
        settled = settled.unionByName(joined.where("next IS NULL").select(*columns))
        moving = joined.where("next IS NOT NULL").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
    up = first.unionByName(settled)
    return (linked.join(up, "message_id")
            .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent", "sent", "text"))
