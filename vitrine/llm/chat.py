"""Chat conversations as training text with a mask of what the model should write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.templates import compile_template
from vitrine.session import ship_package

#: Strings that mean something to the reader of the output, and so may not occur in texts.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for m in messages %}<s>{{ m.role | escape }}[INST]"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "[/INST]</s>{% endfor %}")
#: Characters after which a long conversation goes on in another row.
PART = 1 << 20


def escaper(controls: Sequence[str] = CONTROLS):
    """A function that breaks control strings by a backslash after their first character, and doubles backslashes."""
    starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
    pattern = re.compile(rf"\\|{starts}")
    return lambda text: pattern.sub(lambda found: f"{found[0]}\\", text)


def unescape(text: str) -> str:
    """The text before escaping."""
    return re.sub(r"\\(\\?)", r"\1", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: Sequence[str] = CONTROLS) -> DataFrame:
    """``conv_id, part, text, starts, ends`` from rows of ``conv_id, turn, role, text``.

    ``starts`` and ``ends`` bound the generated spans, in characters of the
    row's text. Turns of equal number are in order of role and text; repeated
    rows are turns of their own. Null roles and texts are empty; rows without a
    conversation id form one conversation. A conversation longer than a part
    has several rows, in order. Partitions hold whole conversations and read
    them turn by turn, so even a very long one takes little memory.
    """
    ship_package(turns.sparkSession)

    def messages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch["key"], batch["role"], batch["text"], strict=True)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = compile_template(template, {"escape": escaper(controls)})
        rows, size = [], 0
        for key, own in groupby(messages(batches), key=lambda row: row[0]):
            part, text, length, starts, ends = 0, [], 0, [], []
            for piece, marked in chain(write({"role": role, "text": said} for _, role, said in own), [(None, False)]):
                if piece is None or length >= PART:
                    if text or not part:
                        rows.append((key, part, "".join(text), starts, ends))
                        size += length
                    part, text, length, starts, ends = part + 1, [], 0, [], []
                if piece:
                    text.append(piece)
                    if marked:
                        starts.append(length)
                        ends.append(length + len(piece))
                    length += len(piece)
                if rows and (size >= 4 * PART or len(rows) >= 5000):
                    yield pd.DataFrame(rows, columns=["key", "part", "text", "starts", "ends"])
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["key", "part", "text", "starts", "ends"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return (
        turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "turn", empty("role"), empty("text"))
        .repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
        .mapInPandas(render, "key string, part int, text string, starts array<int>, ends array<int>")
        .select(F.when(F.col("key") != "", F.col("key")).cast(kind).alias("conv_id"), "part", "text", "starts", "ends"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read the output of ``format_conversations`` with its own template back, and digest it.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. ``formatted`` must come straight from the formatter, or
    be sorted by conversation and part.
    """
    turn = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.S)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("key", "text", "starts", "ends")), strict=True))
        found = []
        for key, parts in groupby(rows, key=lambda row: row[0]):
            turns, loss, count, characters, size, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for _, text, starts, ends in parts:
                size += len(text)
                for start, end in zip(starts, ends, strict=True):
                    learned = unescape(text[start:end])
                    characters += len(learned)
                    loss.update(learned.encode("utf-8", "replace"))
                rest, at = rest + text, 0
                for match in turn.finditer(rest):
                    turns.update(f"{unescape(match[1])}\n{unescape(match[2])}\n".encode("utf-8", "replace"))
                    count, at = count + 1, match.end()
                rest = rest[at:]
            found.append((key, count, turns.hexdigest(), characters, loss.hexdigest(), size))
            if len(found) == 5000:
                yield pd.DataFrame(found, columns=names)
                found = []
        if found:
            yield pd.DataFrame(found, columns=names)

    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "text", "starts", "ends")
        .mapInPandas(read, "key string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
        .select(F.when(F.col("key") != "", F.col("key")).cast(kind).alias("conv_id"), *names[1:]))
