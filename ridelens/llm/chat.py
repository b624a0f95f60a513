"""Chat formatting: one training text per conversation.

A conversation becomes

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi.<|im_end|>

Adjacent turns of one role share a block, their texts parted by
`<|im_sep|>`. Control strings inside a text are escaped by a backslash after
their `<`, so the template can always be told from what was said and the turns
can be read back exactly. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, SEP = "<|im_start|>", "<|im_end|>", "<|im_sep|>"


def escape(text: Column) -> Column:
    """Text without any `<|`: each gets one more backslash in between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Inverse of `escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text):

    - formatted: the whole text
    - pieces: the same text cut where the loss mask changes, each piece with
      `in_loss`; only the words of `trained_role` are in the loss, without the
      template around them

    Rows are ordered by turn, then role and text, NULL first, so repeated rows
    and equal turn numbers have a fixed order and all stay. A NULL role or text
    is empty; rows without a conv_id form one conversation. A conversation's
    text is one value, so it has to fit in a task. Other columns are ignored;
    no turns give no rows.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Positions at which the role changes; each begins a block.
    chats = chats.withColumn(
        "starts",
        F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 OR turns[i].role != turns[i - 1].role)"),
    )
    chats = chats.withColumn(
        "blocks",
        F.expr(
            "transform(starts, (s, k) -> struct(turns[s].role AS role, transform("
            "slice(turns, s + 1, coalesce(get(starts, k + 1), size(turns)) - s), t -> t.text) AS texts))"
        ),
    )

    def piece(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def block_pieces(block: Column) -> Column:
        said = F.transform(
            block["texts"],
            lambda text, i: F.array(
                piece(F.when(i > 0, F.lit(SEP)).otherwise(""), F.lit(False)),
                piece(escape(text), block["role"] == trained_role),
            ),
        )
        head = piece(F.concat(F.lit(START), _escape_role(block["role"]), F.lit("\n")), F.lit(False))
        return F.concat(F.array(head), F.flatten(said), F.array(piece(F.lit(END + "\n"), F.lit(False))))

    pieces = F.filter(F.flatten(F.transform("blocks", block_pieces)), lambda p: p["text"] != "")
    return chats.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces"
    )


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted text: array of struct(role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = _unescape_role(F.substring_index(block, "\n", 1))
        body = F.regexp_replace(F.regexp_replace(block, r"\A[^\n]*\n", ""), r"<\|im_end\|>\n\z", "")
        return F.transform(
            F.split(body, r"<\|im_sep\|>"),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: the number
    and digest of turns, the length and digest of the text under the loss mask,
    and the formatted length."""
    chats = format_conversations(turns)
    said = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("pieces", lambda p: p["in_loss"]), lambda p: unescape(p["text"]))
    return (
        chats.withColumn("turns", parse_formatted(F.col("formatted")))
        .withColumn("loss", F.array_join(loss, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
