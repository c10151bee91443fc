"""Conversations as training text that provably parses back into the same turns.

Only built-in functions are used. Each turn is rendered, parsed again and compared with its source.
Where they differ, more of it is escaped, until they are identical. So a text that imitates the
template's markers cannot forge a turn, and all other texts stay as they are.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterfold.llm.documents import readable

_CHUNK = 512


@dataclass(frozen=True)
class ChatTemplate:
    r"""The grammar ``(start role "\n" text end "\n")*``.

    In a text, a marker is escaped by a backslash after its first character, and whatever looks like
    an escaped marker gets one more. A role is escaped by percent-encoding.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def __post_init__(self) -> None:
        tails = self.start[1:] + self.end[1:]
        for marker, other in ((self.start, self.end), (self.end, self.start)):
            well_formed = re.fullmatch(r"[<\[{][^\\\n]+", marker)
            if not well_formed or marker[0] in tails or other.startswith(marker):
                raise ValueError(
                    f"{marker!r} must open with a bracket that occurs nowhere else in the markers, "
                    "hold no backslash or line break, and not be the beginning of the other marker"
                )

    def render(self, role: Column, text: Column) -> Column:
        """One turn, with the least escaping under which ``parse`` gives it back."""
        source = F.array(F.struct(role.alias("role"), text.alias("text")))
        attempts = [
            F.concat(
                F.lit(self.start), header, F.lit("\n"), body, F.lit(self.end + "\n")
            )
            for header, body in (
                (role, text),
                (role, self.escape(text)),
                (F.url_encode(role), self.escape(text)),
            )
        ]
        return F.coalesce(
            *(F.when(self.parse(attempt) == source, attempt) for attempt in attempts),
            F.raise_error("a turn does not survive the round trip"),
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of ``role`` and ``text``.

        Like a tokenizer, it takes every marker for a marker, wherever it stands.
        """

        def turn(body: Column) -> Column:
            header = F.substring_index(body, "\n", 1)
            return F.struct(
                F.coalesce(F.try_url_decode(header), header).alias("role"),
                self.unescape(F.substr(body, F.length(header) + 2)).alias("text"),
            )

        segments = F.filter(
            F.split(formatted, re.escape(self.start)), lambda _, place: place > 0
        )
        bodies = F.transform(
            segments, lambda segment: F.substring_index(segment, self.end, 1)
        )
        return F.transform(bodies, turn)

    def escape(self, text: Column) -> Column:
        """The text without any marker in it."""
        heads = (rf"{head}(?=\\*+{tail})" for head, tail in self._marker_patterns())
        return F.regexp_replace(text, "|".join(heads), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        places = (
            rf"(?<={head}\\)(?=\\*+{tail})" for head, tail in self._marker_patterns()
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(places)})", "")

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """The unescaped texts that the spans of a loss mask cover.

        Finding a code point means counting from the start, so the text is first cut into chunks.
        """

        def covered(chunks: Column, span: Column) -> Column:
            skipped = F.floor(span["start"] / _CHUNK).cast("int")
            reach = F.floor(span["length"] / _CHUNK).cast("int") + 2
            nearby = F.array_join(F.slice(chunks, skipped + 1, reach), "")
            return self.unescape(
                F.substr(nearby, span["start"] % _CHUNK + 1, span["length"])
            )

        once = F.array(
            F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK}}}"), 0)
        )
        return F.transform(
            once, lambda chunks: F.transform(spans, partial(covered, chunks))
        )[0]

    def _marker_patterns(self) -> list[tuple[str, str]]:
        return [
            (re.escape(marker[0]), re.escape(marker[1:]))
            for marker in (self.start, self.end)
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_mask``: the ``start`` and ``length``, in code
    points from 0, of each text of a trained role. Turns are rendered and verified where they are
    read; only their concatenation needs a conversation in one place, as the one value it becomes.
    Where a conversation may be too large for that, use ``format_conversation_parts``.

    A null role or text is empty, and long texts stay whole. Turns without a number come last, ties
    are ordered by their rendered text, and a repeated row is a further turn. A row without a
    ``conv_id`` stands alone with its repeats. Other columns are ignored; no rows give no rows.
    """
    return _format_turns(turns, template, trained_roles)


def format_conversation_parts(
    turns: DataFrame,
    turns_per_part: int = 1024,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Like ``format_conversations``, with a row for each ``part`` of so many turn numbers.

    The parts of a conversation go to different tasks, so one conversation may fill much of the
    table. Joined in rising order, they are its whole text; the turns without a number form the
    null part, which comes last. Each ``loss_mask`` counts from the start of its own part.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    return _format_turns(
        turns, template, trained_roles, part=F.floor(F.col("turn") / turns_per_part)
    )


def _format_turns(
    turns: DataFrame,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    **divisions: Column,
) -> DataFrame:
    """The text and the loss mask for each conversation and value of the ``divisions``."""
    group = ["conv_id", "orphan", *divisions]
    rendered = turns.select(
        "conv_id",
        "turn",
        *(value.alias(name) for name, value in divisions.items()),
        F.when(F.isnull("conv_id"), F.xxhash64("turn", "role", "text")).alias("orphan"),
        readable("role").isin(list(trained_roles)).alias("trained"),
        template.render(readable("role"), readable("text")).alias("rendered"),
    )
    so_far = (
        Window.partitionBy(*group)
        .orderBy(F.asc_nulls_last("turn"), "rendered")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    size = F.length("rendered")
    header = F.instr("rendered", "\n")
    text_span = F.struct(
        (F.col("end") - size + header).cast("int").alias("start"),
        (size - header - len(template.end) - 1).alias("length"),
    )
    in_order = F.sort_array(F.collect_list(F.struct("end", "rendered")))
    return (
        rendered.withColumn("end", F.sum(size).over(so_far))
        .groupBy(*group)
        .agg(
            F.array_join(in_order["rendered"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), text_span))).alias(
                "loss_mask"
            ),
        )
        .drop("orphan")
    )
