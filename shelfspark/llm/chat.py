"""Chat formatting from every participant's point of view.

For each speaker of a conversation, the whole dialogue is rendered with that speaker
as the assistant and all others as named users; masks mark the assistant's turns,
which a model would be trained on. System turns stay system turns.

Every turn is a row of its own, so a conversation may be of any length. ``chat_texts`` joins
turns to texts of a size that the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, read_table

START, END = "<|im_start|>", "<|im_end|>\n"
ORDER = ("turn", "speaker", "content")


def rotated_turns(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Each turn of ``turns`` (conv_id, turn, text and the ``speaker`` column), once for each participant (perspective).

    Columns: conv_id, perspective, turn, speaker, content; role and name, as the chat shows them; text, the rendered turn; and
    train_from: where in ``text`` the part starts that a model is trained on, to its end. It is null unless the perspective speaks.

    Turns are ordered by number, then speaker and content; a null number counts as turn 0. Repeated rows count once. A
    null speaker is called "unknown", a null text is empty, and null conversation ids are one conversation. A conversation of
    system turns alone has no participant and gives no row. Turn marks within a message are spelled with a space, so
    that no message can pass for another turn.
    """
    t = documents_of(turns, "conv_id", "turn", speaker, "text").toDF("conv_id", "turn", "speaker", "content")
    t = t.select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
                 F.coalesce("speaker", F.lit("unknown")).alias("speaker"), F.coalesce("content", F.lit("")).alias("content")).distinct()
    people = documents_of(turns, "conv_id", speaker).toDF("conv", "perspective").fillna("unknown", ["perspective"])
    people = people.where("perspective != 'system'").distinct()
    role = (F.when(F.col("speaker") == "system", "system").when(F.col("speaker") == F.col("perspective"), "assistant")
            .otherwise("user"))
    label = F.concat(F.lit(" name="), F.regexp_replace("name", r"[\s<>|]+", "_"))
    head = F.concat(F.lit(START), "role", F.coalesce(label, F.lit("")), F.lit("\n"))
    said = F.regexp_replace("content", r"<\|(?=im_(start|end)\|>)", "< |")
    return (t.join(people, t["conv_id"].eqNullSafe(people["conv"])).withColumn("role", role)
            .withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
            .select("conv_id", "perspective", *ORDER, "role", "name", F.concat(head, said, F.lit(END)).alias("text"),
                    F.when(F.col("role") == "assistant", F.length(head)).alias("train_from")))


def chat_texts(rotated: DataFrame, turns: int) -> DataFrame:
    """The rows of ``rotated_turns`` joined to texts; each holds the turns of one perspective whose numbers share a span of ``turns``.

    Columns: conv_id, perspective, part (0 for the first span), text, and trained: the spans of ``text``, in code
    points with the end exclusive, that a model is trained on.
    """
    text = ("conv_id", "perspective", "part")
    before = Window.partitionBy(*text).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    placed = (rotated.withColumn("part", F.floor(F.col("turn") / turns))
              .withColumn("at", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))))
    span = F.struct((F.col("at") + F.col("train_from")).alias("start"), (F.col("at") + F.length("text")).alias("end"))
    said = F.array_sort(F.collect_list(F.struct("at", "text")))
    return placed.groupBy(*text).agg(
        F.array_join(F.transform(said, lambda m: m["text"]), "").alias("text"),
        F.array_sort(F.collect_list(F.when(F.col("train_from").isNotNull(), span))).alias("trained"))


def conversation_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation, rendered once for each participant."""
    return rotated_turns(read_table(spark, folder, "conversations"))
