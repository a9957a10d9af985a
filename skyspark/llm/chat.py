"""Chat formatting: a role automaton checks turn order and a template writes the turns.

The template is data: what opens and closes a turn of each role, and whose
text carries the training loss. The formatted conversation is a list of
segments, each with its loss flag; their texts, joined, are the string to
tokenize. Control strings that occur inside a turn's text are escaped so that
the markers stay unambiguous, and ``parse_turns`` reads the turns back.

Everything is written with Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


@dataclass(frozen=True)
class Template:
    """How turns are marked, and which role may follow which.

    ``opening`` and ``closing`` surround the role name's line and the turn.
    ``follows`` maps each state (the last role; "" before the first turn) to
    the roles allowed next. ``loss_roles`` are the roles to be learned.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


# Each character that markers are built from, and what stands for it inside a
# text. The backslash comes first: afterwards each one starts a code of two.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))


def escape(text: Column) -> Column:
    for raw, code in ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for raw, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(raw))
    return text


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: ``conv_id, turn, position, allowed, segments``.

    ``segments`` is an array of (text, loss): the marker and role, the escaped
    text, the closing marker. ``allowed`` tells whether the automaton permits
    the role after the one before it. Turns are ordered by turn number, then
    role, then text, so ties and repeated rows have one defined order; a null
    turn number comes first. A null text or role is an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    steps = F.create_map(*(F.lit(f"{a}>{b}") if k == 0 else F.lit(True) for a, to in template.follows.items() for b in to for k in (0, 1)))
    state = F.lag("role", 1, "").over(order)
    no_loss = F.lit(False)
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return rows.select(
        "conv_id",
        "turn",
        F.row_number().over(order).alias("position"),
        F.coalesce(F.element_at(steps, F.concat(state, F.lit(">"), "role")), no_loss).alias("allowed"),
        F.array(
            segment(F.concat(F.lit(template.opening), escape(F.col("role")), F.lit(template.after_role)), no_loss),
            segment(escape(F.col("text")), F.col("role").isin(*template.loss_roles)),
            segment(F.lit(template.closing), no_loss),
        ).alias("segments"),
    )


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id, valid, segments``, from columns conv_id, turn, role, text.

    ``valid`` is true if every turn follows in an allowed order. Conversations
    in another order are formatted all the same. Rows without a conversation
    id form one conversation of their own. An empty table gives no rows.
    """
    rows = format_turns(turns, template)
    return rows.groupBy("conv_id").agg(
        F.every("allowed").alias("valid"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("position", "segments"))), lambda x: x["segments"])).alias("segments"),
    )


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) turns of a formatted string, with escapes undone."""
    parts = F.split(formatted, F.lit(template.closing), -1)  # the markers hold no pattern characters
    whole = F.slice(parts, F.lit(1), F.size(parts) - 1)
    start = len(template.opening) + 1

    def turn(part: Column) -> Column:
        colon = F.instr(part, template.after_role)
        role = F.substring(part, F.lit(start), colon - start)
        text = F.substring(part, colon + len(template.after_role), F.length(part))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(whole, turn)


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What each formatted conversation holds, read back from its segments.

    The turns come from parsing the joined string, the learned text from the
    segments under the loss flag: ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars, valid``.
    """
    joined = lambda segments: F.array_join(F.transform(segments, lambda s: s["text"]), "")
    read = formatted.select(
        "conv_id",
        "valid",
        joined(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    ).select("*", parse_turns(F.col("formatted"), template).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )

