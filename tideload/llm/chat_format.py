"""Chat formatting with a grammar that is checked by parsing its own output.

A conversation becomes one text::

    <|user|>
    How are you?<|end|>
    <|assistant|>
    Fine.<|end|>

:func:`parse` is the deterministic reader of that grammar.  Every turn is first
rendered as it is and read back; where the reading differs from the source, the
turn holds text that looks like markup, and it is escaped by one more
backslash after its ``<`` signs.  Escaping is undone exactly by the reader, so
what is read back always equals what was written.  All steps are DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
#: Text in which "<", any backslashes and "|" follow each other is escaped by one backslash more.
ESCAPE = (r"<(\\*)\|", r"<\\$1|")
UNESCAPE = (r"<\\(\\*)\|", r"<$1|")


def render_turn(role: Column, text: Column) -> Column:
    """One turn of the grammar; a role's special characters are percent-encoded."""
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text, start, length).

    ``start`` and ``length`` place the turn's text, as it stands in
    ``formatted``, in code points from 0.
    """
    def turn(piece: Column) -> Column:
        head = F.instr(piece, "|>\n")
        body = F.substr(piece, head + 3)
        return F.struct(F.url_decode(F.substr(piece, F.lit(3), head - 3)).alias("role"),
                        F.regexp_replace(body, *UNESCAPE).alias("text"),
                        (head + 2).alias("start"), F.length(body).alias("length"), F.length(piece).alias("whole"))

    def placed(turns: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        ends = F.aggregate(turns, first, lambda so_far, t: F.struct(
            (so_far["at"] + t["whole"] + len(END)).alias("at"),
            F.concat(so_far["starts"], F.array(so_far["at"] + t["start"])).alias("starts")), lambda x: x["starts"])
        return F.transform(F.arrays_zip(turns.alias("turn"), ends.alias("start")), lambda x: F.struct(
            x["turn"]["role"].alias("role"), x["turn"]["text"].alias("text"), x["start"].alias("start"), x["turn"]["length"].alias("length")))

    pieces = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")
    return F.transform(F.array(F.transform(pieces, turn)), placed)[0]


def format_conversations(rows: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by ``turn`` (null first), ties by role and text, and
    repeated rows stay.  A null role or text is empty, and a null conv_id is a
    conversation of its own.  ``loss_spans`` (start, length in code points)
    holds the texts that a model is trained on, those of ``learn_role``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = rows.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("rendered", render_turn(F.col("role"), F.col("text")))
    read_back = plain.withColumn("back", parse(F.col("rendered")))
    same = (F.size("back") == 1) & (F.get("back", F.lit(0))["role"] == F.col("role")) & (F.get("back", F.lit(0))["text"] == F.col("text"))
    escaped = render_turn(F.col("role"), F.regexp_replace("text", *ESCAPE))
    turns = read_back.withColumn("rendered", F.when(same, F.col("rendered")).otherwise(escaped))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "rendered"))).alias("turns"))
    joined = grouped.select("conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"))
    return joined.select("conv_id", "formatted", F.transform(
        F.filter(parse(F.col("formatted")), lambda t: t["role"] == learn_role), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back, as sizes and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` the unescaped texts under ``loss_spans`` one after another.
    """
    masked = F.transform("loss_spans", lambda s: F.regexp_replace(F.substr("formatted", s["start"] + 1, s["length"]), *UNESCAPE))
    read = formatted.select("conv_id", parse(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"), F.length("formatted").alias("n"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("n").cast("long").alias("formatted_chars"))
