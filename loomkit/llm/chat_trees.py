"""Trees of replies as training conversations.

Messages name the message they answer, so a discussion is a tree and every path
from its root to a leaf is one possible conversation.  Ancestors are found by
self-joins that double their reach each time; a path of a thousand turns
takes ten of them.  The best branches of each tree are then written in one chat
format, with a mask for the texts a model should learn to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import stored

OPEN, SEPARATOR, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The first character, escapes, and the rest of the control strings of common chat formats.
_PLAIN = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every control string, so that none is left; ``unescape`` undoes it."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def chain_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Linear conversations as reply trees: each message answers the one before it.

    Adds ``id``, ``parent`` and ``score`` (0).  Rows that share a turn follow each other by
    role and text; a null turn comes first; null conversation ids are one conversation.
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    placed = turns.withColumn("_place", F.row_number().over(order))
    owner = F.coalesce(F.col(conversation).cast("string"), F.lit(""))
    return placed.select(*turns.columns, F.concat_ws("/", owner, "_place").alias("id"),
                         F.when(F.col("_place") > 1, F.concat_ws("/", owner, F.col("_place") - 1)).alias("parent"),
                         F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(leaf, rank, place, id): the messages of each tree's ``branches`` best paths from root to leaf.

    ``messages`` has unique ids, a parent id (null, or of no message: a root) and a
    score; null scores count as 0.  A path's score is the sum of its messages' scores, ties go to the
    smaller leaf id.  Messages without id, and replies that run in circles, are on no path.
    """
    nodes = messages.where("id is not null")
    ids = nodes.select(F.col("id").alias("parent"))
    replies = nodes.where("parent is not null").join(ids, "parent", "left_semi").select("id", F.col("parent").alias("up"))
    state = nodes.select("id", F.coalesce("score", F.lit(0.0)).cast("double").alias("total")).join(
        replies, "id", "left").select("id", "up", F.coalesce("up", "id").alias("top"), F.lit(1).alias("depth"), "total")
    # After k rounds ``up`` is the ancestor 2**k messages above, or null once the path above is complete.
    levels = [stored(state, "reply-ancestors")]
    n_nodes = levels[0].count()
    whole = levels[0]  # every message's latest state; a completed one is not written again
    while 1 << (len(levels) - 1) <= n_nodes and levels[-1].where("up is not null").limit(1).count():
        above = whole.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("top").alias("_top"),
                             F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        moved = levels[-1].where("up is not null").join(above, "up").select(
            "id", F.col("_up").alias("up"), F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"),
            (F.col("total") + F.col("_total")).alias("total"))
        levels.append(stored(moved, "reply-ancestors"))
        whole = whole.where("up is null").unionByName(levels[-1])

    answered = replies.select(F.col("up").alias("id"))
    leaves = whole.where("up is null").join(answered, "id", "left_anti")
    order = Window.partitionBy("top").orderBy(F.desc("total"), "id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    paths = chosen.select(F.col("id").alias("leaf"), "rank", F.col("depth").alias("place"), "id")
    for k in reversed(range(len(levels) - 1)):
        up = levels[k].where("up is not null").select("id", "up")
        here = F.struct("place", "id"), F.struct((F.col("place") - (1 << k)).alias("place"), F.col("up").alias("id"))
        both = F.when(F.col("up").isNull(), F.array(here[0])).otherwise(F.array(*here))
        paths = paths.join(up, "id", "left").select("leaf", "rank", F.inline(both)).select("leaf", "rank", "place", "id")
    return paths


def _part(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_paths(paths: DataFrame, messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One conversation per path: (leaf, rank, keep..., formatted, segments).

    ``segments`` cuts ``formatted`` into (text, loss) parts; loss is true for assistant
    texts alone, so each part can be tokenized and masked by itself.  Null roles and
    texts are empty.  ``keep`` names message columns taken from the leaf.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = messages.select("id", role.alias("role"), escape(text).alias("text"), *(F.col(c).alias(f"_{c}") for c in keep))
    turns = paths.join(said, "id").groupBy("leaf", "rank").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("_turns"),
        *(F.max(F.when(F.col("id") == F.col("leaf"), F.col(f"_{c}"))).alias(c) for c in keep))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        _part(F.concat(F.lit(OPEN), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
        _part(t["text"], t["role"] == "assistant"), _part(F.lit(CLOSE), F.lit(False)))))
    return turns.select("leaf", "rank", *keep, segments.alias("segments")).select(
        "leaf", "rank", *keep, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, control strings restored."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.struct(
        unescape(F.substring_index(p, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SEPARATOR, -1), CLOSE, 1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, control strings restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted, then read back: its turns, learned text and their digests."""
    messages = stored(chain_turns(turns), "messages")
    done = format_paths(best_paths(messages), messages, keep=("conv_id",))
    read = done.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                       read_turns(F.col("formatted")).alias("_turns"), learned_text(F.col("segments")).alias("_learned"))
    whole = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
                       "formatted_chars")
