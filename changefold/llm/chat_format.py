"""Turns reply trees into training conversations.

Messages form trees: each names the message that it replies to.  A branch is
the path from a root to a message without replies.  The steps are

1. iterative self-joins double the reach of every message's link (1, 2, 4, ...
   messages up), adding up depth and score, so a thread of n messages takes
   log2(n) joins, not n;
2. the branches of a tree are ranked by their mean message score;
3. the same doubled links list the messages of the chosen branches;
4. each branch becomes one conversation in a marked-up template, as segments
   that say whether they count for the training loss.

Everything runs as DataFrame operations.  A conversation is one row by its
nature; until the last step all work is spread over single messages.

The template writes ``<|im_start|>role``, a new line, the text and
``<|im_end|>`` with a new line.  Control strings inside roles and texts are
escaped reversibly, so a text can never open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.common import settled

START = "<|im_start|>"
END = "<|im_end|>\n"


def escaped(text: Column, one_line: bool = False) -> Column:
    """``text`` without ``<|`` (and without line ends): a backslash starts each escape."""
    out = F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("<\\p"))
    return F.replace(out, F.lit("\n"), F.lit("\\l")) if one_line else out


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    out = F.replace(F.replace(text, F.lit("\\l"), F.lit("\n")), F.lit("\\p"), F.lit("|"))
    return F.replace(out, F.lit("\\b"), F.lit("\\"))


def _reach(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links of doubling length, and what lies between every message and its root.

    The k-th table has ``tree, id, up`` for the messages with an ancestor ``up``
    exactly 2**k messages higher.  The other one has ``tree, id, depth, total``:
    the messages from ``id`` up to its root and the sum of their scores.  A
    message leaves the doubling as soon as its root is reached.
    """
    above = messages.select("tree", F.col("id").alias("parent")).withColumn("found", F.lit(True))
    reached = settled(
        messages.join(above, ["tree", "parent"], "left").select(
            "tree",
            "id",
            F.when(F.col("found"), F.col("parent")).alias("up"),
            F.lit(1).cast("long").alias("depth"),
            F.coalesce("score", F.lit(0.0)).alias("total"),
        ),
        "thread-links",
    )
    n_messages, levels = reached.count(), []
    rooted, climbing = reached.where("up is null"), reached.where("up is not null")
    # A message in or under a circle of replies never gets to a root; the count ends its climb.
    while 1 << len(levels) <= n_messages and not climbing.isEmpty():
        levels.append(climbing.select("tree", "id", "up"))
        further = climbing.unionByName(rooted).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("d"), F.col("total").alias("t")
        )
        reached = settled(
            climbing.join(further, ["tree", "up"]).select(
                "tree", "id", F.col("next").alias("up"), (F.col("depth") + F.col("d")).alias("depth"), (F.col("total") + F.col("t")).alias("total")
            ),
            "thread-links",
        )
        rooted, climbing = rooted.unionByName(reached.where("up is null")), reached.where("up is not null")
    return levels, rooted.drop("up")


def conversations_of(messages: DataFrame, branches: int | None = 1, trained_role: str = "assistant") -> DataFrame:
    """The best ``branches`` of every tree (all if None), each as one conversation.

    ``messages`` has ``tree, id, parent, role, text, score``.  Returns ``tree``,
    ``leaf``, ``rank`` from 1, ``score``, ``formatted`` and ``segments``, an
    array of ``text, trained`` that joined gives ``formatted``; only texts of
    ``trained_role`` are trained on.

    Null roles and texts count as empty, null scores as 0.  A message whose
    parent is missing is a root.  Ties go to the smaller leaf id.  Of messages
    with the same tree and id one is used.  Messages without a tree or id, and
    those in or under a circle of replies, belong to no branch.
    """
    columns = ["parent", "score", "role", "text"]
    unique = (
        messages.where("tree is not null and id is not null")
        .groupBy("tree", "id")
        .agg(F.min(F.struct(*columns)).alias("m"))
        .select("tree", "id", "m.*")
    )
    unique = settled(unique, "thread-messages")
    levels, rooted = _reach(unique)

    parents = unique.select("tree", F.col("parent").alias("id"))
    leaves = rooted.join(parents, ["tree", "id"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranked = leaves.select("tree", F.col("id").alias("leaf"), (F.col("total") / F.col("depth")).alias("score")).withColumn(
        "rank", F.row_number().over(best)
    )
    chosen = settled(ranked if branches is None else ranked.where(F.col("rank") <= branches), "thread-leaves")

    paths = chosen.withColumns({"id": F.col("leaf"), "above": F.lit(0).cast("long")})
    # From the longest links down, so that a short branch takes part only in the last, short ones.
    for k, level in reversed(list(enumerate(levels))):
        own = F.struct(F.col("id"), F.col("above"))
        higher = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("above") + (1 << k)).alias("above")))
        longer = (
            paths.join(level, ["tree", "id"], "left")
            .select("tree", "leaf", "score", "rank", F.explode(F.array_compact(F.array(own, higher))).alias("m"))
            .select("tree", "leaf", "score", "rank", "m.*")
        )
        # Stored at every step: one plan of all steps would grow with the longest thread.
        paths = settled(longer, "thread-paths")

    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), escaped(role, one_line=True), F.lit("\n"))
    turn = F.struct(
        (-F.col("above")).alias("at"),
        head.alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        (role == trained_role).alias("trained"),
    )

    def segments(x: Column) -> Column:
        def part(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        return F.array(part(x["head"], F.lit(False)), part(x["body"], x["trained"]), part(F.lit(END), F.lit(False)))

    turns = paths.join(unique.select("tree", "id", "role", "text"), ["tree", "id"]).select("tree", "leaf", "score", "rank", turn.alias("turn"))
    return (
        turns.groupBy("tree", "leaf", "score", "rank")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("tree", "leaf", "rank", "score", F.flatten(F.transform("turns", segments)).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` pairs of a formatted conversation, unescaped."""
    turns = F.split(formatted, r"<\|im_end\|>\n")

    def turn(x: Column) -> Column:
        line = F.instr(x, "\n")
        return F.struct(
            unescaped(F.substring(x, F.lit(len(START) + 1), line - len(START) - 1)).alias("role"),
            unescaped(F.substring(x, line + 1, F.char_length(x))).alias("text"),
        )

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped, in order."""
    return unescaped(F.array_join(F.filter(segments, lambda x: x["trained"])["text"], ""))


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as reply trees in which each turn answers the one before.

    Turns with equal numbers follow each other by role and text.
    """
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(F.col("conv_id").alias("tree"), at.alias("id"), "role", "text").select(
        "tree", "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and describes what reading the formatted text gives back."""
    formatted = conversations_of(threads(conversations))
    line = F.lit("\n")
    turns = F.transform(read_turns(F.col("formatted")), lambda x: F.concat(x["role"], line, x["text"], line))
    loss = trained_text(F.col("segments"))
    return formatted.select("tree", "formatted", turns.alias("turns"), loss.alias("loss")).select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
