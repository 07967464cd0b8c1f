"""Chats as training windows of a token budget, with every answer learned once.

A conversation is read turn by turn. Running token sums decide where a window
ends: always between turns. The next window starts with the system turn and as
much recent history as its share of the budget holds; what is repeated there is
left out of the loss. Marks look like ``<|user|>`` and ``<|end|>``; a bar inside
a text or a role is escaped, so nothing written in a chat can pass for a mark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.packing import encoder, read_ranks

END = "<|end|>"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Text without any bar; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("|", "\\p")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: "|" if found[1] == "p" else found[1], text)


def format_turn(role: str, text: str) -> str:
    return f"<|{escape(role)}|>{escape(text)}{END}"


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of formatted text."""
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn[2:].partition("|>")
        yield unescape(role), unescape(text)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    for batch in batches:
        for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            yield conv, role or "", text or ""


def _conversation(turns: Iterator[tuple[str, str]], count, budget: int, history: int) -> Iterator[dict]:
    """Windows of one conversation; holds one window at a time."""
    system: list[tuple[str, str, int]] = []
    window: list[tuple[str, str, int]] = []
    repeated, sums, number = 0, [0], 0

    def close() -> dict:
        text, loss, fresh = "", [], 0
        parts = []
        for place, (role, turn, _) in enumerate(window):
            if place == repeated:
                fresh = len(text)
            if place >= repeated and role == "assistant":
                start = len(text) + len(turn) - len(turn.partition("|>")[2])
                loss.append({"start": start, "end": len(text) + len(turn) - len(END)})
            parts.append(turn)
            text += turn
        return {"window": number, "text": text, "fresh": fresh, "loss": loss, "n_tokens": sums[-1]}

    for role, text in turns:
        turn = format_turn(role, text)
        size = count(turn)
        if len(window) > repeated and sums[-1] + size > budget:
            yield close()
            number += 1
            kept = len(window)
            room = min(history, budget - size - sum(s for _, _, s in system))
            while kept > len(system) and sums[-1] - sums[kept - 1] <= room:
                kept -= 1
            window = system + window[kept:]
            repeated, sums = len(window), [0]
            for _, _, known in window:
                sums.append(sums[-1] + known)
        if number == 0 and not window and role == "system":
            system = [(role, turn, size)]
        window.append((role, turn, size))
        sums.append(sums[-1] + size)
    yield close()


def _windows(batches: Iterator[pa.RecordBatch], ranks: bytes, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("fresh", pa.int64()),
                        ("loss", pa.list_(span)), ("n_tokens", pa.int64())])
    rows, size = [], 0
    for conv, turns in groupby(_turns(batches), key=lambda turn: turn[0]):
        for row in _conversation(((role, text) for _, role, text in turns), lambda t: len(encode(t)), budget, history):
            rows.append({"conv_id": conv} | row)
            size += len(row["text"])
            if size > 8_000_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def format_chats(conversations: DataFrame, budget: int = 2048, history: int = 512,
                 ranks: str | None = None) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), text, fresh (where text begins that no
    earlier window has), loss (character spans to learn) and n_tokens. A single
    turn above the budget stands in a window that exceeds it, as turns are never
    cut. Null texts and roles count as empty; equal turn numbers go by role and
    text; repeated rows are turns of their own; rows without a conv_id make one
    conversation.
    """
    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        partial(_windows, ranks=read_ranks(ranks), budget=budget, history=history),
        "conv_id long, window long, text string, fresh long, loss array<struct<start: long, end: long>>, "
        "n_tokens long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for at in range(0, batch.num_rows, 500) for row in batch.slice(at, 500).to_pylist())
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("n_windows", pa.int64())])
    found = []
    for conv, windows in groupby(rows, key=lambda row: row["conv_id"]):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = n_loss = n_chars = n_windows = 0
        for row in windows:
            n_windows += 1
            n_chars += len(row["text"])
            for role, text in read_turns(row["text"][row["fresh"] :]):
                n_turns += 1
                turns.update(f"{role}\n{text}\n".encode())
            for span in row["loss"]:
                target = unescape(row["text"][span["start"] : span["end"]])
                n_loss += len(target)
                learned.update(target.encode())
        found.append({"conv_id": conv, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": n_loss,
                      "loss_sha256": learned.hexdigest(), "formatted_chars": n_chars, "n_windows": n_windows})
        if len(found) == 10_000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    if found:
        yield pa.RecordBatch.from_pylist(found, schema)


def chat_report(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows: turns, learned text and sizes."""
    return (windows.select("conv_id", "window", "text", "fresh", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long, n_windows long"))
