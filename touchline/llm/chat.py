"""Chat records of any known layout as one text each, with the parts to learn marked.

Which fields a record fills names its layout: the hash of their nested paths selects a
declared mapping to turns. The template marks turns with control strings; strings in
the texts that look like control strings, of this template or other common ones, get a
backslash that reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

#: Field paths of each layout, and the turns (role, text) they make as SQL over the record's fields.
LAYOUTS = {
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role as role, m.content as text))",
    ("conversations[].from", "conversations[].value"): """transform(conversations, m -> struct(
        case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))""",
    ("completion", "prompt"): "arrays_zip(array('user', 'assistant'), array(prompt, completion))",
    ("prompt", "response"): "arrays_zip(array('user', 'assistant'), array(prompt, response))",
    ("instruction", "output"): "arrays_zip(array('user', 'assistant'), array(instruction, output))",
    ("input", "instruction", "output"): r"""arrays_zip(
        array('user', 'assistant'), array(concat(instruction, '\n\n', input), output))""",
    ("instruction", "output", "system"): """arrays_zip(
        array('system', 'user', 'assistant'), array(system, instruction, output))""",
}

# After < or [, what makes it a control string: ours and those of other templates.
_AFTER_ANGLE = r"/?s>|</?SYS>>|\|"
_AFTER_SQUARE = r"/?INST\]"
_OPEN = rf"(<(?=\\*(?:{_AFTER_ANGLE}))|\[(?=\\*(?:{_AFTER_SQUARE})))"


def escape(text: Column) -> Column:
    """Put a backslash into every control string; one more where backslashes already break it up."""
    return F.regexp_replace(text, F.lit(_OPEN), F.lit(r"$1\\"))


def unescape(text: Column) -> Column:
    """Exact inverse of escape."""
    return F.regexp_replace(text, F.lit(_OPEN + r"\\"), F.lit("$1"))


def _paths(schema: StructType) -> dict[str, Column]:
    """Known field paths that a schema has, each with whether a record fills it."""
    known = {path for paths in LAYOUTS for path in paths}
    out = {}
    for path in sorted(known):
        name, _, inner = path.partition("[].")
        kind = schema[name].dataType if name in schema.names else None
        if inner and isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            if inner in kind.elementType.names:
                out[path] = F.col(name).isNotNull()
        elif not inner and kind is not None:
            out[path] = F.col(name).isNotNull()
    return out


def _fingerprint(paths: Column) -> Column:
    return F.sha2(F.array_join(paths, "\n"), 256)


def canonical_turns(records: DataFrame, name: str = "turns") -> DataFrame:
    """`records` with their turns, an array of (role, text), in column `name`.

    Layouts may differ from row to row: fields that are null do not count, nor do fields
    that no layout knows. Records of an unknown layout have null turns.
    """
    paths = _paths(records.schema)
    filled = F.array_compact(F.array(*[F.when(there, F.lit(path)) for path, there in paths.items()]))
    layout = _fingerprint(filled)
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for wanted, sql in LAYOUTS.items():
        if set(wanted) <= set(paths):
            mapped = F.expr(sql).cast("array<struct<role: string, text: string>>")
            turns = F.when(layout == _fingerprint(F.array(*map(F.lit, wanted))), mapped).otherwise(turns)
    return records.withColumn(name, turns)


def format_turns(turns: str, learn: str = "assistant") -> Column:
    """Parts (text, loss) of a conversation in the template; in a row they are the formatted text.

    Loss is true for the escaped texts of role `learn` alone. Null roles and texts are empty.
    """

    def parts(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)), F.lit(False)),
            part(escape(text), role == learn),
            part(F.lit(END), F.lit(False)),
        )

    return F.flatten(F.transform(turns, parts))


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) of a formatted text."""
    marked = F.split(formatted, F.lit(r"<\|end\|>\n"))
    marked = F.slice(marked, 1, F.size(marked) - 1)

    def turn(one: Column) -> Column:
        fields = F.split(F.substr(one, F.lit(len(TURN) + 1)), F.lit(r"<\|text\|>"), 2)
        return F.struct(unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text"))

    return F.transform(marked, turn)


def format_chats(records: DataFrame, learn: str = "assistant") -> DataFrame:
    """`records` with `parts` (text, loss) and `formatted`, the whole text; null for unknown layouts.

    Columns of those names are replaced.
    """
    turned = canonical_turns(records, "_turns").withColumn("parts", format_turns("_turns", learn))
    return turned.withColumn("formatted", F.array_join("parts.text", "")).drop("_turns")


def group_messages(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One record (id, messages) for each conversation of a table with a row for each turn.

    Messages follow `turn`, nulls first; rows that share one follow role and text, and
    repeated rows stay. A conversation is one value, so it must fit into a task.
    """
    messages = F.array_sort(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy(id_column).agg(messages.alias("messages"))


def summarise_chats(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What reading the formatted conversations back gives: turns, their digest, and the text to learn.

    (id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). The first digest
    is over each turn's role and text, each followed by a newline; the second over all
    text under the loss mask, unescaped. Equal digests mean that nothing was lost.
    """
    chats = format_chats(group_messages(rows, id_column))
    turns = read_turns("formatted")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    return chats.select(
        id_column,
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
