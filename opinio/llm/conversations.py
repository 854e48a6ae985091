"""Conversations formatted for training by a chat template, and read back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.chat_template import compile_template, unescape, unescape_line

START, END = "<|im_start|>", "<|im_end|>"
TEMPLATE = ("{% for m in messages %}" + START + "{{ m.role | escape_line }}\n"
            "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
            "{% else %}{{ m.text | escape }}{% endif %}" + END + "\n{% endfor %}")

_FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                        ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _rendered(batches: Iterator[pa.RecordBatch], template: str) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation, so only one conversation is held at a time."""
    render = compile_template(template)

    def finish(conv: int | None, turns: list[dict]) -> dict:
        texts, spans, at = [], [], 0
        for text, generated in render({"messages": turns}):
            if generated:
                spans.append({"start": at, "end": at + len(text)})
            texts.append(text)
            at += len(text)
        return {"conv_id": conv, "formatted": "".join(texts), "generated": spans}

    now: list = []
    for batch in batches:
        done = []
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now and now[0] != conv:
                done.append(finish(*now))
                now = []
            now = now or [conv, []]
            now[1].append({"role": role or "", "text": text or ""})
        yield pa.RecordBatch.from_pylist(done, _FORMATTED)
    if now:
        yield pa.RecordBatch.from_pylist([finish(*now)], _FORMATTED)


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Per ``conv_id``: ``formatted`` text, and the spans (code points) in it that the model is to generate.

    ``rows`` has ``conv_id, turn, role, text``.  Turns go by number, null
    last, and equal numbers by role and text.  Null roles and texts are empty; rows
    without ``conv_id`` form one conversation.  Repeated rows are repeated turns.
    """
    ordered = (rows.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        partial(_rendered, template=template),
        "conv_id long, formatted string, generated array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation that ``TEMPLATE`` has formatted."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        turns.append((unescape_line(role), unescape(text[:text.rindex(END)])))
    return turns


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            turns = read_turns(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            rows.append((conv, len(turns), _sha256(whole), len(loss), _sha256(loss), len(text)))
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list("abcdef"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What training would see of each conversation, read back from its formatted text.

    Number and digest of its turns, and length and digest of the text to generate.
    """
    return format_conversations(rows).mapInArrow(_digests, _DIGESTS)
