"""Format conversations for training with a declarative template and a loss mask.

A template says how a turn opens and closes, which roles are trained on and
which role may follow which.  The text comes out as segments, each with a flag
that says whether the loss counts there.  Control strings that occur inside a
turn's text are escaped, so the conversation can be read back exactly.

Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Every control string starts with ``mark``; ``escape`` put inside a mark makes it ordinary text."""

    mark: str = "<|"
    escape: str = "\x10"  # data link escape: a control character that texts hardly ever hold
    open_turn: str = "<|turn|>"
    open_text: str = "<|text|>"
    close_turn: str = "<|end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    # From the last role ("" at the start) to the roles that may follow.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final_roles: tuple[str, ...] = ("assistant",)


def escaped(text: Column, t: ChatTemplate) -> Column:
    """Double each escape character, then break up each mark."""
    doubled = F.replace(text, F.lit(t.escape), F.lit(t.escape * 2))
    return F.replace(doubled, F.lit(t.mark), F.lit(t.mark[0] + t.escape + t.mark[1:]))


def unescaped(text: Column, t: ChatTemplate) -> Column:
    joined = F.replace(text, F.lit(t.mark[0] + t.escape + t.mark[1:]), F.lit(t.mark))
    return F.replace(joined, F.lit(t.escape * 2), F.lit(t.escape))


def role_order_error(roles: Column, t: ChatTemplate) -> Column:
    """Run the state machine over the roles: NULL if they are in order, else the first fault.

    The state is the last role; a role that may not follow it stops the run.
    """
    allowed = F.array(*(F.lit(f"{a}>{b}") for a, after in t.follows.items() for b in after))

    def step(state, role):
        ok = F.array_contains(allowed, F.concat(state["last"], F.lit(">"), role))
        fault = F.concat(role, F.lit(" after "), F.when(state["last"] == "", "start").otherwise(state["last"]))
        return F.struct(role.alias("last"), F.coalesce(state["fault"], F.when(~ok, fault)).alias("fault"))

    start = F.struct(F.lit("").alias("last"), F.lit(None).cast("string").alias("fault"))
    final = F.array(*map(F.lit, t.final_roles))
    return F.aggregate(roles, start, step, lambda s: F.coalesce(
        s["fault"], F.when(~F.array_contains(final, s["last"]), F.concat(F.lit("ends with "), s["last"]))))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss) and ``order_error``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in
    order of ``turn`` (NULL last), then role, then text; repeated rows stay.  NULL roles
    and texts count as empty.  Conversations out of order are formatted all
    the same, with the fault in ``order_error``.
    """
    t = template or ChatTemplate()
    turn = F.struct(F.isnull("turn").alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    trained = F.array(*map(F.lit, t.trained_roles))

    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(x):
        head = F.concat(F.lit(t.open_turn), escaped(x["role"], t), F.lit(t.open_text))
        return F.array(segment(head, F.lit(False)),
                       segment(escaped(x["text"], t), F.array_contains(trained, x["role"])),
                       segment(F.lit(t.close_turn), F.lit(False)))

    return grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                          role_order_error(F.transform("turns", lambda x: x["role"]), t).alias("order_error"))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """Read the turns (role, text) back from a formatted conversation."""
    t = template or ChatTemplate()
    parts = F.split(formatted, _literal(t.open_turn))
    parts = F.slice(parts, F.lit(2), F.size(parts))

    def turn(part):
        halves = F.split(F.left(part, F.length(part) - len(t.close_turn)), _literal(t.open_text))
        return F.struct(unescaped(F.get(halves, F.lit(0)), t).alias("role"), unescaped(F.get(halves, F.lit(1)), t).alias("text"))

    return F.transform(parts, turn)


def trained_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask, unescaped, in order."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], t)), "")


def _literal(text: str) -> Column:
    return F.lit("".join(f"\\{c}" if not c.isalnum() else c for c in text))
