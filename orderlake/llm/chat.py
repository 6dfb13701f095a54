"""Chat formatting from an event log.

A chat service logs what happens to messages: they are posted, streamed in deltas,
edited, and generated anew. The final messages are rebuilt from the log and written as
one training text per conversation, with a mask of the parts to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Strings that chat templates give a meaning: the bracket that opens them, and the rest.
CONTROL = r"(\|[a-z_]+\|>|/?s>|unk>|pad>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    r"""Put a backslash behind the opening bracket of each control string, as in `[\INST]`."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into messages: `conversation`, `message`, `at`, `role` and `text`.

    Events have `conversation`, `message`, `seq`, `kind`, `role` and `text`. In the order
    of `seq`, `post` and `edit` set the whole text, `regenerate` discards it, and
    `delta` adds to it. An event logged twice counts once. A message stands where its
    first event does (`at`) and has that event's role. Null texts are empty.
    """
    sets = F.col("kind").isin("post", "edit", "regenerate")
    text = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    event = F.struct("seq", F.col("kind").alias("kind"), text.alias("text"))
    logs = events.groupBy("conversation", "message").agg(
        F.min(F.struct("seq", "role")).alias("first"),
        F.max(F.when(sets, F.struct("seq", "kind", text.alias("text")))).alias("since"),
        F.collect_list(event).alias("events"),
    )
    live = F.filter(F.array_distinct(F.sort_array("events")), lambda e: F.col("since").isNull() | (e >= F.col("since")))
    texts = F.transform(live, lambda e: e["text"])
    return logs.select("conversation", "message", F.col("first.seq").alias("at"), F.col("first.role").alias("role"), F.array_join(texts, "").alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: `formatted`, its training text, and `segments`.

    The segments add up to `formatted`; those with `loss` are the texts of the role to
    learn, without the marks around them. Texts cannot forge a mark: control strings
    inside them are escaped, and roles are URL-encoded. A null role is empty. Messages
    are ordered by `at`, then by role and text. A null conversation is one of its own.
    """
    role = F.coalesce("role", F.lit(""))
    message = F.struct("at", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"), "message")
    chats = messages.groupBy("conversation").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    marked = lambda m: F.array(
        segment(F.concat(F.lit(OPEN), F.url_encode(m["role"]), F.lit("\n")), F.lit(False)),
        segment(m["text"], m["role"] == learn),
        segment(F.lit(CLOSE), F.lit(False)),
    )
    chats = chats.select("conversation", F.flatten(F.transform("messages", marked)).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of `role` and `text`."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn, i: i > 0)
    role = lambda turn: F.url_decode(F.substring_index(turn, "\n", 1))
    text = lambda turn: unescape(F.regexp_extract(turn, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1))
    return F.transform(turns, lambda turn: F.struct(role(turn).alias("role"), text(turn).alias("text")))


def digest(chats: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, read back from the formatted text and mask."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    chats = chats.select("conversation", F.length("formatted").cast("long").alias("chars"), turns.alias("turns"), F.array_join(learnt, "").alias("learnt"))
    return chats.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
