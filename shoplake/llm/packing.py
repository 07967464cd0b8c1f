"""Token ids packed into training rows of one length by best fit, longest first.

Documents longer than a row fill whole rows; what is left of them and the
shorter ones are pieces to pack. A task gathers pieces up to a bound, sorts
them by length and puts each one into the row whose free space fits it most
closely, which a segment tree over free spaces finds in logarithmic time. Rows
never mix tasks, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# Words, numbers, other characters and white space, as the byte-level vocabulary splits them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space too long for the pattern, which keeps a step in memory for each character of it.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{1000,}")

# Tokens that a task holds while it packs.
_POOL = 4_000_000

PACKED = ("ids binary, segment_ends array<int>, segments array<struct<doc_id: long, first_token: long>>, "
          "position_resets array<int>, n_tokens int")


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """Token ids of any text, however long its white space is.

    The pattern takes a run of white space as one piece, but for its last
    character if something follows. Long runs are cut out in the same way here.
    """
    words, piece = encoding(ranks).encode_ordinary, encoding(ranks, r"[\s\S]+").encode_ordinary

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for run in _LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += words(text[done : run.start()])
            ids += piece(text[run.start() : end])
            done = end
        return ids + words(text[done:]) if done else words(text)

    return encode


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers such that no row's sizes exceed ``capacity``.

    Leaf s of the tree tells whether a row with s free places exists; the
    search finds the smallest s that fits.
    """
    width = 1 << capacity.bit_length()
    tree = [0] * (2 * width)
    open_rows: list[list[int]] = [[] for _ in range(capacity + 1)]
    rows: list[list[int]] = []

    def change(space: int, by: int) -> None:
        node = space + width
        while node:
            tree[node] += by
            node >>= 1

    def smallest(space: int) -> int | None:
        node = space + width
        if tree[node]:
            return space
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < width:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - width
            node >>= 1
        return None

    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[item]
        space = smallest(size)
        if space is None:
            row, space = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[space].pop()
            change(space, -1)
        rows[row].append(item)
        if space > size:
            open_rows[space - size].append(row)
            change(space - size, 1)
    return rows


def _rows(pieces: list[tuple[int | None, int, np.ndarray]], length: int, padding: int) -> pa.RecordBatch:
    columns: dict[str, list] = {"ids": [], "ends": [], "segments": [], "resets": [], "n": []}
    for row in best_fit_decreasing([len(ids) for _, _, ids in pieces], length):
        parts = [pieces[k] for k in row]
        ends = np.cumsum([len(ids) for _, _, ids in parts])
        matrix_row = np.full(length, padding, "<i4")
        matrix_row[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
        columns["ids"].append(matrix_row.tobytes())
        columns["ends"].append(ends)
        columns["segments"].append([{"doc_id": doc, "first_token": first} for doc, first, _ in parts])
        columns["resets"].append(np.concatenate([[0], ends[:-1]]))
        columns["n"].append(int(ends[-1]))
    segment = pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64())])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns["ids"], pa.binary()), pa.array(columns["ends"], pa.list_(pa.int32())),
         pa.array(columns["segments"], pa.list_(segment)), pa.array(columns["resets"], pa.list_(pa.int32())),
         pa.array(columns["n"], pa.int32())], ["ids", "segment_ends", "segments", "position_resets", "n_tokens"])


def _pack(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int, padding: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks)
    pieces, held = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.array(encode(text.as_py() or ""), np.int32)
            for at in range(0, len(ids), length):
                pieces.append((doc, at, ids[at : at + length]))
            held += len(ids)
            if held >= _POOL:
                yield _rows(pieces, length, padding)
                pieces, held = [], 0
    if pieces:
        yield _rows(pieces, length, padding)


def pack(docs: DataFrame, length: int = 2048, ranks: str | None = None, padding: int = 50256) -> DataFrame:
    """Rows of ``length`` token ids holding every token of ``docs`` (doc_id, text) once.

    ``ids`` is a little-endian 32-bit matrix row, filled up with ``padding``;
    ``segment_ends`` are cumulative lengths of its segments, ``position_resets``
    the places where positions start again at 0, and ``segments`` names each
    one's document and first token there. Null and empty texts have no tokens
    and thus no segment; a null doc_id stays null; repeated rows are packed each.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pack, ranks=read_ranks(ranks), length=length, padding=padding), PACKED)


def unpack(row: dict, length: int = 2048) -> list[tuple[int, int, list[int]]]:
    """Document, first token and ids of each segment of a packed row."""
    ids = np.frombuffer(row["ids"], "<i4", length)
    return [(segment["doc_id"], segment["first_token"], ids[start:end].tolist())
            for segment, start, end in zip(row["segments"], row["position_resets"], row["segment_ends"])]
