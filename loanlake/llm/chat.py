"""Chat formatting with typed content parts.

A message holds an ordered list of parts.  `PART_RENDERERS` visits each part by
its kind: text is escaped and copied, an image, audio clip or document becomes
a placeholder, and its reference and the number of tokens it expands to are
recorded beside the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


START, BODY, END = "<|start|>", "<|body|>", "<|end|>"

PARTS_TYPE = ("array<struct<kind:string,text:string,ref:string,width:bigint,height:bigint,"
              "seconds:double,pages:bigint>>")

# Control strings of this template and of common chat formats: "<|", "<s>", "</s>", "[INST]", "[/INST]".
_CONTROL_TAIL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash inside every control string, so none is left whole."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`: take one backslash out again."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL_TAIL, "$1")


def _or_empty(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def _blocks(size: Column, block: int) -> Column:
    return F.ceil(F.coalesce(size, F.lit(0)) / block)


#: What each kind of part becomes in the text.
PART_RENDERERS = {
    "text": lambda part: escape(_or_empty(part["text"])),
    "image": lambda part: F.lit("<|image|>"),
    "audio": lambda part: F.lit("<|audio|>"),
    "document": lambda part: F.lit("<|document|>"),
}

#: Tokens that a placeholder stands for: image patches of 28 pixels, 25 audio frames a second,
#: 1,024 tokens a page.
PART_TOKENS = {
    "image": lambda part: _blocks(part["width"], 28) * _blocks(part["height"], 28),
    "audio": lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * 25),
    "document": lambda part: F.coalesce(part["pages"], F.lit(0)) * 1024,
}


def _visit(part: Column, visitors: dict, otherwise: Column) -> Column:
    result = otherwise
    for kind, visitor in visitors.items():
        result = F.when(part["kind"] == kind, visitor(part)).otherwise(result)
    return result


def text_parts(text: Column) -> Column:
    """A plain text as a list of one text part; null text is empty."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), _or_empty(text).alias("text"), F.lit(None).alias("ref"),
        F.lit(None).alias("width"), F.lit(None).alias("height"), F.lit(None).alias("seconds"),
        F.lit(None).alias("pages"))).cast(PARTS_TYPE)


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    `turns` has conv_id, turn, role and parts (`PARTS_TYPE`); other columns are
    ignored.  Turns follow in order of turn, then role, then text; repeated rows
    are kept and a null turn comes first.  A null role or null parts are empty,
    and a part of unknown kind is rendered as nothing.  Rows with a null conv_id
    form one conversation.

    Returns conv_id, n_turns, formatted, loss_spans (start and length, in
    characters of `formatted`, of each assistant text) and attachments (turn,
    kind, ref, tokens) in order.
    """
    role = _or_empty(F.col("role"))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS_TYPE))
    rendered = turns.select(
        "conv_id", "turn", role.alias("role"),
        F.concat(F.lit(START), escape(role), F.lit(BODY)).alias("head"),
        F.array_join(F.transform(parts, lambda p: _visit(p, PART_RENDERERS, F.lit(""))), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*PART_TOKENS)), lambda p: F.struct(
            F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            _visit(p, PART_TOKENS, F.lit(0)).cast("long").alias("tokens"))).alias("attached"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    message = F.concat("head", "body", F.lit(END))
    placed = rendered.select(
        "conv_id", "role", "attached", message.alias("message"),
        F.row_number().over(in_order).alias("at"), F.length("body").cast("long").alias("length"),
        F.sum(F.length(message)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", "message", "role", "attached", "length",
        (F.col("end") - len(END) - F.col("length")).alias("start")))).alias("turns"))
    return gathered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["message"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"))


def read_chats(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text, unescaped; placeholders stay in the text."""
    messages = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda m: m != "")
    return F.transform(messages, lambda m: F.struct(
        unescape(F.substring_index(F.substring(m, len(START) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescape(F.substring_index(m, BODY, -1)).alias("text")))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format the conversations (conv_id, turn, role, text) and digest what is read back from the formatted text."""
    chats = format_chats(turns.withColumn("parts", text_parts(F.col("text"))))
    turns_read = F.transform(read_chats(F.col("formatted")),
                             lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    under_loss = F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = chats.select("conv_id", F.size(turns_read).cast("long").alias("n_turns"),
                        F.array_join(turns_read, "").alias("turns"), F.array_join(under_loss, "").alias("loss"),
                        F.length("formatted").cast("long").alias("formatted_chars"),
                        F.size("attachments").cast("long").alias("n_attachments"))
    return read.select("conv_id", "n_turns", F.sha2(F.col("turns").cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       "formatted_chars", "n_attachments")
