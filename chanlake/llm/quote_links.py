"""Rebuilding the order of reply from messages that quote each other.

Replies in mail and forum archives repeat what they answer behind ``>`` marks, and what
that answered behind several. Many keep only a part of it, or write answers in between.
Every message is cut into blocks of lines at one quote level, and these into paragraphs,
lines and sentences. Hashes of what is quoted are joined to the messages that wrote it,
which gives each reply its parent; following parents gives the thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.sources.storage import materialize

#: Quote marks at the start of a line, with blanks between them.
MARKS = r"^([ \t]*>)+"
#: A line that only announces the quote right below it.
ATTRIBUTION = r"(?i)^.{1,200}\bwrote:\s*$"
#: Where a sentence ends within a paragraph.
SENTENCE_END = r"(?<=[.!?\u2026\u0964\u1362]) |(?<=[\u3002\uff01\uff1f]) ?"


def quote_level(line: Column) -> Column:
    """Number of quote marks that a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def _blocks(plain: Column) -> Column:
    """Runs of lines at one quote level, as arrays of the level and the text."""
    before = F.concat(F.array(F.lit(-1)), F.transform(plain, lambda line: line["level"]))
    # a run starts with its level between two control characters; the entry past the last line is NULL and drops out
    marked = F.zip_with(
        plain,
        before,
        lambda line, level: F.when(line["level"] == level, line["text"]).otherwise(
            F.concat(F.lit("\0"), line["level"].cast("string"), F.lit("\1"), line["text"])
        ),
    )
    runs = F.filter(F.split(F.array_join(marked, "\n"), r"\n?\x00"), lambda run: run != "")
    return F.transform(runs, lambda run: F.split(run, r"\x01", 2))


def _units(block: Column) -> Column:
    """``level``, ``size`` and ``key`` of a block and of its paragraphs, lines and sentences."""
    level, text = block[0].cast("int"), block[1]
    paragraphs = F.split(text, r"\n{2,}")
    sentences = F.transform(paragraphs, lambda part: F.split(F.translate(part, "\n", " "), SENTENCE_END))
    flat = F.transform(F.concat(F.array(text), paragraphs), lambda part: F.trim(F.regexp_replace(part, r"\n+", " ")))
    units = F.filter(F.concat(flat, F.split(text, "\n"), F.flatten(sentences)), lambda unit: unit != "")
    return F.transform(
        F.array_distinct(units),
        lambda unit: F.struct(level.alias("level"), F.length(unit).alias("size"), F.xxhash64(unit).alias("key")),
    )


def split_quotes(messages: DataFrame, text: str) -> DataFrame:
    """``messages`` with ``_own``, what each says itself, and ``_units``, the passages at all quote levels.

    Passages at level 0 are the message's own.
    """
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(quote_level(line).alias("level"), F.regexp_replace(line, MARKS + " ?", "").alias("text")),
    )
    # the short search spares most lines the long one
    def announces(line: Column) -> Column:
        return F.lower(line["text"]).contains("wrote:") & line["text"].rlike(ATTRIBUTION)

    def quoted_next(line: Column, at: Column) -> Column:
        return F.coalesce(F.get("_all", at + 1)["level"] > line["level"], F.lit(False))

    # columns of their own, so that each is computed once for all its uses
    table = messages.withColumn("_all", lines)
    table = table.withColumn("_lines", F.filter("_all", lambda line, at: ~(quoted_next(line, at) & announces(line)))).drop("_all")
    table = table.withColumn(
        "_plain",
        F.transform(
            "_lines",
            lambda line: F.struct(
                line["level"].alias("level"),
                F.trim(F.regexp_replace(F.lower(line["text"]), r"[\s\x00\x01]+", " ")).alias("text"),
            ),
        ),
    )
    written = F.transform(F.filter("_lines", lambda line: line["level"] == 0), lambda line: line["text"])
    answer = F.regexp_replace(F.array_join(written, "\n"), r"^\s+|\s+$", "")
    return table.withColumns(
        {
            "_own": F.when(F.col(text).rlike(r"(^|\n)[ \t]*>"), answer).otherwise(F.col(text)),
            "_units": F.flatten(F.transform(_blocks(F.col("_plain")), _units)),
        }
    )


def _threads(parents: DataFrame) -> DataFrame:
    """First message, depth and branch of every message, by doubling the steps towards the root.

    ``parents(conversation, message, parent)`` has one row per message; a parent is an
    earlier message, so the walk ends. A branch lists the places on the way down where it
    takes another answer than the first: the depth of the message answered there, negated,
    and the answer taken.
    """
    first = parents.where("parent is not null").groupBy("conversation", "parent").agg(F.min("message").alias("message"))
    marked = parents.join(first.select("conversation", "message", F.lit(True).alias("first")), ["conversation", "message"], "left")
    turn = F.array(F.struct(F.lit(0).alias("up"), F.col("message").alias("answer")))
    current = materialize(
        marked.select(
            "conversation",
            "message",
            F.coalesce("parent", "message").alias("root"),
            F.col("parent").isNotNull().cast("int").alias("depth"),
            F.when(F.col("parent").isNotNull() & F.col("first").isNull(), turn).otherwise(F.slice(turn, 1, 0)).alias("branch"),
            F.col("parent").isNull().alias("done"),
        ),
        "threads",
    )
    # seen from a message further up, every turn lies deeper
    deeper = F.transform("branch", lambda x: F.struct((x["up"] - F.col("more")).alias("up"), x["answer"].alias("answer")))
    settled = current.where("done")
    while not (walking := current.where("not done")).isEmpty():
        above = settled.union(walking).select(
            "conversation",
            F.col("message").alias("root"),
            F.col("root").alias("next"),
            F.col("depth").alias("more"),
            F.col("branch").alias("upper"),
            "done",
        )
        current = materialize(
            walking.drop("done")
            .join(above, ["conversation", "root"])
            .select(
                "conversation",
                "message",
                F.col("next").alias("root"),
                (F.col("depth") + F.col("more")).alias("depth"),
                F.concat("upper", deeper).alias("branch"),
                "done",
            ),
            "threads",
        )
        settled = settled.union(current.where("done"))
    return settled.drop("done")


def link_quotes(
    messages: DataFrame, conversation: str = "conv_id", message: str = "turn", text_column: str = "text"
) -> DataFrame:
    """``messages`` without quotes, with the place of each in its thread.

    ``conversation`` names the archive or page that holds a message and ``message`` its
    number there, in the order of writing. Adds ``parent`` (the message it answers),
    ``thread`` (the first message above it), ``depth`` (answers in between) and ``branch``,
    which tells apart the lines of answers in a thread; ``in_reply_order`` sorts by them.
    The text column keeps only what the message itself says.

    The parent is the earliest message of the conversation that wrote a passage quoted at
    the lowest level; if no such message is there, the next level counts. A passage is a
    whole block of quoted lines or a paragraph, line or sentence of it. Where several
    messages are quoted at that level, passages that only one message wrote count before
    others, and longer ones before shorter ones. Messages that
    quote nothing known start a thread, as do those without a conversation or number. A
    NULL or empty text stays as it is. Repeated numbers count as one message when links
    are followed, and every row stays. Input columns named like a new column are replaced.
    """
    new = ("parent", "thread", "depth", "branch")
    names = [c for c in messages.columns if c.lower() not in new]
    parts = split_quotes(messages, text_column).select(
        F.col(conversation).alias("_conversation"),
        F.col(message).alias("_message"),
        *(F.col("_own").alias(c) if c == text_column else F.col(c) for c in names),
        "_units",
    )
    parts = materialize(parts, "messages")
    known = parts.where("_conversation is not null and _message is not null").select(
        F.col("_conversation").alias("conversation"), F.col("_message").alias("message"), "_units"
    )
    units = known.select("conversation", "message", F.inline("_units"))
    wrote = (
        units.where("level = 0")
        .groupBy("conversation", "key")
        .agg(F.min("message").alias("parent"), (F.min("message") != F.max("message")).alias("shared"))
    )
    answered = (
        units.where("level > 0")
        .join(wrote, ["conversation", "key"])
        .where("parent < message")
        .groupBy("conversation", "message")
        .agg(F.min(F.struct("level", "shared", -F.col("size"), "parent")).alias("nearest"))
    )
    parents = (
        known.select("conversation", "message")
        .distinct()
        .join(answered, ["conversation", "message"], "left")
        .select("conversation", "message", F.col("nearest.parent").alias("parent"))
    )
    parents = materialize(parents, "parents")
    placed = parents.join(_threads(parents), ["conversation", "message"]).select(
        F.col("conversation").alias("_conversation"), F.col("message").alias("_message"), "parent", F.col("root").alias("thread"), "depth", "branch"
    )
    return parts.join(placed, ["_conversation", "_message"], "left").select(
        *names,
        "parent",
        F.coalesce("thread", "_message").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("branch", F.array().cast(placed.schema["branch"].dataType)).alias("branch"),
    )


def in_reply_order(linked: DataFrame, conversation: str = "conv_id", message: str = "turn") -> DataFrame:
    """Linked messages as conversations: each message before its answers, and one branch after the other.

    Where a message has several answers, everything below the first comes before the
    second. Every message stays a row of its own, so that a long thread can spread over
    many tasks and files.
    """
    return linked.orderBy(conversation, "thread", "branch", "depth", message)


def chat_messages(linked: DataFrame, role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Linked messages with ``chat``, each message marked with its role for a chat template.

    A message without a role counts as ``user``; a NULL text gives an empty message. A
    backslash parts the signs of markers that a role or text holds itself, so that no text
    can pass for another message.
    """
    role, text = (
        F.replace(F.coalesce(column, F.lit(default)), F.lit("<|"), F.lit("<\\|"))
        for column, default in ((role_column, "user"), (text_column, ""))
    )
    return linked.withColumn("chat", F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n")))
