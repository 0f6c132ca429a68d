"""One chat format for records of different layouts, with a loss mask, in column expressions.

The nested field paths of a table's schema are hashed and looked up among the fingerprints of
known layouts; the mapping found there turns a record into turns. A turn is marked by control
strings. Control strings inside a text are escaped, so the formatted text can be read back.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Characters that begin or end a control string, and what stands for them. "&" comes first.
ESCAPES = {"&": "&amp;", "<|": "&lt;|", "<s>": "&lt;s>", "</s>": "&lt;/s>",
           "[INST]": "&lsqb;INST]", "[/INST]": "&lsqb;/INST]"}
UNESCAPES = {"&lsqb;": "[", "&lt;": "<", "&newline;": "\n", "&amp;": "&"}


def fingerprint(paths: set[str]) -> str:
    """Digest of a set of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Layout:
    """Field paths of a record layout and the SQL for its turns (turn, role, text)."""

    fields: frozenset[str]
    turns: str


def _pairs(*pairs: tuple[str, str]) -> str:
    rows = ", ".join(f"struct({n}L as turn, '{role}' as role, {text} as text)"
                     for n, (role, text) in enumerate(pairs))
    return f"array({rows})"


def _messages(column: str, role: str, text: str) -> str:
    return (f"transform({column}, (m, i) -> struct(cast(i as bigint) as turn, "
            f"m.`{role}` as role, m.`{text}` as text))")


_LAYOUTS = [
    Layout(frozenset({"turn", "role", "text"}),
           "array(struct(cast(turn as bigint) as turn, role, text))"),
    Layout(frozenset({"messages[].role", "messages[].content"}),
           _messages("messages", "role", "content")),
    Layout(frozenset({"conversations[].from", "conversations[].value"}),
           "transform(" + _messages("conversations", "from", "value") + ", t -> struct(t.turn, "
           "case t.role when 'human' then 'user' when 'gpt' then 'assistant' else t.role end "
           "as role, t.text))"),
    Layout(frozenset({"instruction", "input", "output"}),
           _pairs(("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))"),
                  ("assistant", "output"))),
    Layout(frozenset({"prompt", "response"}),
           _pairs(("user", "prompt"), ("assistant", "response"))),
]
LAYOUTS = {fingerprint(set(layout.fields)): layout for layout in _LAYOUTS}


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaves of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, T.StructType):
        dot = "." if prefix else ""
        return set().union(*(field_paths(f.dataType, prefix + dot + f.name) for f in schema))
    return {prefix}


def find_layout(schema: T.StructType) -> Layout:
    """The layout whose fields the schema has; further columns do not matter."""
    paths = field_paths(schema)
    for known, layout in LAYOUTS.items():
        if fingerprint(paths & layout.fields) == known:
            return layout
    raise ValueError(f"no known record layout among the fields {sorted(paths)}")


def canonical_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) from ``records`` (conv_id and the fields of a known layout)."""
    return records.select("conv_id", F.explode(F.expr(find_layout(records.schema).turns))
                          .alias("t")).select("conv_id", "t.turn", "t.role", "t.text")


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for code, plain in UNESCAPES.items():
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns stand in the order of ``turn``, nulls first;
    turns with one number are ordered by role and text, and repeated rows are repeated turns.
    Null roles and texts count as empty. ``loss_spans`` lists start and length, in code points of
    ``formatted``, of each text of the assistant. Rows without conv_id form one conversation.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&newline;"))
    line = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), role.alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    frame = len(TURN_START) + 1
    spans = F.aggregate(
        "lines",
        F.struct(F.lit(0).alias("at"),
                 F.expr("cast(array() as array<struct<start: int, size: int>>)").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + frame + F.char_length(t["head"]) + F.char_length(t["text"])
             + len(TURN_END)).alias("at"),
            F.when(t["role"] == TRAINED_ROLE, F.concat(a["spans"], F.array(F.struct(
                (a["at"] + frame + F.char_length(t["head"])).alias("start"),
                F.char_length(t["text"]).alias("size")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    formatted = F.array_join(F.transform("lines", lambda t: F.concat(
        F.lit(TURN_START), t["head"], F.lit("\n"), t["text"], F.lit(TURN_END))), "")
    return listed.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, TURN_END.replace("|", r"\|"))
    bodies = F.transform(F.slice(parts, 1, F.size(parts) - 1),
                         lambda p: F.substr(p, F.lit(len(TURN_START) + 1)))
    return F.transform(bodies, lambda b: F.struct(
        unescaped(F.substring_index(b, "\n", 1)).alias("role"),
        unescaped(F.substr(b, F.char_length(F.substring_index(b, "\n", 1)) + 2)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substr(formatted, s["start"] + 1, s["size"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and describes what the formatted conversations give back."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
