"""One chat format for conversations that arrive in different layouts.

Each nested field path of a table's schema is hashed. A layout is a declarative mapping
keyed by the hashes of the paths it reads; the layouts whose hashes the schema holds turn
its rows into canonical (role, text) turns. A table merged from several sources may hold
several layouts: each row then uses the most specific one whose fields it fills.

The template marks every turn and its text with control strings. The same strings inside
a role or text, and those of other common templates, are escaped reversibly, so a text
can never open or close a turn, and ``read_turns`` gives back exactly what went in.

Everything is DataFrame operations. Defined results: a null role or text is empty; a
conversation without turns, or a row that fills no layout, formats to an empty string;
repeated turns stay, and rows with equal turn numbers are ordered by role and text, a null
number first. Columns that no layout names are ignored. A table that fits no layout is an
error.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings with a meaning in this or other chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_TURNS = "array<struct<role: string, text: string>>"
_FIRST = "(?<=[" + "".join(sorted({re.escape(text[0]) for text in CONTROL_STRINGS})) + "])"
_REST = "(?=" + "|".join(re.escape(text[1:]) for text in CONTROL_STRINGS) + ")"


@dataclass(frozen=True)
class Layout:
    """A way to store conversations: the field paths it needs, and its turns as an array column."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[], Column]
    #: Each row is one turn, to be gathered by conversation and put in order by this column.
    ordered_by: str | None = None

    def hashes(self) -> frozenset[str]:
        return frozenset(map(path_hash, self.paths))

    def filled(self) -> Column:
        """Whether a row holds this layout: all its top-level fields are present."""
        return reduce(lambda a, b: a & b, [F.col(root).isNotNull() for root in sorted({re.split(r"[.\[]", path)[0] for path in self.paths})])


def _turn(role: Column | str, text: Column | str) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    text = F.col(text) if isinstance(text, str) else text
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _pair(asked: Column, answered: str) -> Column:
    return F.array(_turn("user", asked), _turn("assistant", answered))


#: Roles of layouts that name speakers otherwise.
_SPEAKERS = {"human": "user", "gpt": "assistant"}


def _speaker(name: Column) -> Column:
    return reduce(lambda rest, pair: F.when(name == pair[0], pair[1]).otherwise(rest), _SPEAKERS.items(), name)


LAYOUTS = (
    Layout("turn rows", ("turn", "role", "text"), lambda: F.array(_turn(F.col("role"), "text")), ordered_by="turn"),
    Layout("messages", ("messages[].role", "messages[].content"), lambda: F.transform("messages", lambda m: _turn(m["role"], m["content"]))),
    Layout("speakers", ("conversations[].from", "conversations[].value"), lambda: F.transform("conversations", lambda m: _turn(_speaker(m["from"]), m["value"]))),
    Layout("instruction with input", ("instruction", "input", "output"), lambda: _pair(
        F.concat_ws("\n\n", F.col("instruction"), F.when(F.col("input") != "", F.col("input"))), "output")),
    Layout("instruction", ("instruction", "output"), lambda: _pair(F.col("instruction"), "output")),
    Layout("prompt and response", ("prompt", "response"), lambda: _pair(F.col("prompt"), "response")),
    Layout("prompt and completion", ("prompt", "completion"), lambda: _pair(F.col("prompt"), "completion")),
)


def field_paths(kind: T.DataType, path: str = "") -> Iterator[str]:
    """The paths of all leaf fields; array items are marked by []."""
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def path_hash(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:16]


def schema_fingerprint(schema: T.StructType) -> frozenset[str]:
    """The hashes of all nested field paths."""
    return frozenset(map(path_hash, field_paths(schema)))


def matching_layouts(schema: T.StructType) -> list[Layout]:
    """The layouts that a schema can hold, those with the most fields first."""
    found = [layout for layout in LAYOUTS if layout.hashes() <= schema_fingerprint(schema)]
    return sorted(found, key=lambda layout: -len(layout.paths))


def canonical_turns(table: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its id as conv_id, and ``turns``, an array of (role, text).

    Only turn rows are gathered by conversation, which is one training example and
    therefore fits a row; every other layout stays where it is.
    """
    layouts = matching_layouts(table.schema)
    if not layouts:
        raise ValueError(f"no chat layout fits the fields {sorted(field_paths(table.schema))}")
    others = [layout for layout in layouts if not layout.ordered_by]
    if layouts[0].ordered_by and others:
        # A turn may lack its text or number, so rows that fill no other layout are turns if they hold anything of one.
        some = reduce(lambda x, y: x | y, [F.col(path).isNotNull() for path in layouts[0].paths])
        is_turn = layouts[0].filled() | some & ~reduce(lambda x, y: x | y, [layout.filled() for layout in others])
        return _gathered(table.where(is_turn), layouts[0], conversation).union(_in_place(table.where(~is_turn), others, conversation))
    return _gathered(table, layouts[0], conversation) if layouts[0].ordered_by else _in_place(table, layouts, conversation)


def _gathered(table: DataFrame, layout: Layout, conversation: str) -> DataFrame:
    """Turn rows by conversation."""
    turn = F.struct(F.col(layout.ordered_by).alias("turn"), layout.turns()[0].alias("said"))
    grouped = table.groupBy(F.col(conversation).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    return grouped.select("conv_id", F.col("rows.said").cast(_TURNS).alias("turns"))


def _in_place(table: DataFrame, layouts: list[Layout], conversation: str) -> DataFrame:
    """Rows that each hold a conversation, by the first of the layouts that they fill."""
    turns = F.coalesce(*[F.when(layout.filled(), layout.turns().cast(_TURNS)) for layout in layouts], F.array().cast(_TURNS))
    return table.select(F.col(conversation).alias("conv_id"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """The text with no control string in it: backslashes doubled, then one set into each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _FIRST + _REST, r"\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, _FIRST + r"\\" + _REST, ""), F.lit("\\\\"), F.lit("\\"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turns) as training text.

    Returns conv_id, ``formatted``, and ``pieces``: the same text cut into (text, loss),
    where loss marks what the model should learn to say.
    """
    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        return F.array(piece(head, F.lit(False)), piece(escape(turn["text"]), turn["role"] == LEARNED_ROLE), piece(F.lit(END), F.lit(False)))

    cut = conversations.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, TEXT, 1)
        text = F.substring_index(F.substring_index(marked, TEXT, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, re.escape(TURN)), lambda marked: marked != ""), turn)


def learned_text(pieces: Column) -> Column:
    """Everything under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece["loss"]), lambda piece: unescape(piece["text"])), "")


def chat_digest(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the output."""
    turns = F.transform(read_turns(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    read = formatted.select("conv_id", turns.alias("turns"), learned_text(F.col("pieces")).alias("learned"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
