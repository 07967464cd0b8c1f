"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

A merge list decides how far ahead of a token the text can still change it.
``sufficient_lookahead`` works that distance out from the list alone, so the
encoder reads a word of any length through a buffer of constant size and emits
each token once nothing that follows can alter it. Short words repeat a lot and
are remembered; long ones are not.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoplake.llm.text import utf8

_REMEMBERED = 300_000
_SHORT = 64
_NEVER = 1 << 60


def sufficient_lookahead(merges: list[tuple[str, str]], length=len) -> int:
    """How many symbols after a token's end can still change it.

    Two texts that agree up to some place may merge differently from there on.
    A merge (a, b) moves the first difference to the left by the length of a,
    and only if b can stand at the difference; later merges can build on that.
    Going through the list once in order of rank gives the longest such chain.
    """
    reach: dict[str, int] = {}
    furthest = 0
    for left, right in merges:
        moved = reach.get(right, 0) + length(left)
        reach[left + right] = max(reach.get(left + right, 0), reach.get(left, 0), moved)
        reach[left] = max(reach.get(left, 0), moved)
        furthest = max(furthest, moved)
    return furthest


class Codec:
    """Encoder and decoder of one ``tokenizer.json`` file with a BPE model."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.vocab = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead(merges, lambda token: len(token.removesuffix(self.end)))
        library = Tokenizer.from_str(content)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.splitter = library.pre_tokenizer
        probe = "Qz"
        self.lowers = self.splitter.pre_tokenize_str(self.normalize(probe)) == [(probe.lower(), (0, 2))]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.spaced = spec["decoder"] is None
        self.token_bytes = {i: token.encode() for token, i in (self.vocab | self.special).items()}
        if not self.spaced:
            alphabet = _byte_alphabet()
            self.token_bytes |= {i: bytes(alphabet[c] for c in token) for token, i in self.vocab.items()
                                 if i not in self.special.values()}
        # Ids are kept as packed 32-bit integers, which the garbage collector need not walk.
        self.words: dict[str, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbours, best rank first, until no pair of the list is left."""
        rank = self.ranks.get
        ranks = [rank(pair, _NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            at = ranks.index(best)
            symbols[at : at + 2] = [merged := symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], merged), _NEVER)
            if at < len(ranks):
                ranks[at] = rank((merged, symbols[at + 1]), _NEVER)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one word, read symbol by symbol with bounded memory."""
        buffer: list[str] = []
        full = 2 * self.lookahead + _SHORT
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) < full:
                continue
            stable, done = len(buffer) - self.lookahead, 0
            for token in self._merge(buffer.copy()):
                size = len(token.removesuffix(self.end))
                if done + size > stable:
                    break
                done += size
                yield self.vocab[token]
            buffer = buffer[done:]
        for token in self._merge(buffer):
            yield self.vocab[token]

    def _symbols(self, word: str) -> Iterator[str]:
        last = len(word) - 1
        return (c + self.end if k == last else c for k, c in enumerate(word))

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            symbols = [*word[:-1], word[-1] + self.end] if len(word) <= _SHORT else self._symbols(word)
            ids = array("i", self.stream(symbols)).tobytes()
            if len(word) <= _SHORT:
                if len(self.words) >= _REMEMBERED:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def _chunk(self, chunk: bytes) -> bytes:
        """Token ids of text between ASCII white space, which no token or rule crosses."""
        if chunk.isalpha() and self.lowers:
            return self._remember(chunk, self._word(chunk.lower().decode()))
        ids = []
        for part in self.cut.split(chunk.decode()) if self.cut else [chunk.decode()]:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
            elif part:
                for word, _ in self.splitter.pre_tokenize_str(self.normalize(part)):
                    ids.append(self._word(word))
        return self._remember(chunk, b"".join(ids))

    def _remember(self, chunk: bytes, found: bytes) -> bytes:
        if len(chunk) <= _SHORT:
            if len(self.chunks) >= _REMEMBERED:
                self.chunks.clear()
            self.chunks[chunk] = found
        return found

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a whole text, special tokens in it included."""
        known = self.chunks.get
        return np.frombuffer(b"".join([known(chunk) or self._chunk(chunk) for chunk in text.split()]), np.int32)

    def decode(self, ids: np.ndarray | list[int], block: int = 4096) -> Iterator[str]:
        """Text of the ids, piece by piece; bytes that are no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.asarray(ids)
        between = b" " if self.spaced else b""
        for at in range(0, len(ids), block):
            part = between.join(map(self.token_bytes.__getitem__, ids[at : at + block].tolist()))
            yield state.decode(between + part if at else part)
        yield state.decode(b"", final=True)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _tokens(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    codec = Codec(content)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            ids = [codec.encode(text or b"") for text in utf8(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    codec = Codec(content)
    for batch in batches:
        sizes, before, after = [], [], []
        for text in utf8(batch.column(1)):
            ids = codec.encode(text or b"")
            sizes.append(len(ids))
            before.append(hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest())
            digest = hashlib.sha256()
            for piece in codec.decode(ids):
                digest.update(piece.encode())
            after.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(before, pa.string()),
             pa.array(after, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _content(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The lower-casing BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Rows (doc_id, ids) with the token ids of every whole text; null counts as empty.

    ``tokenizer`` is a ``tokenizer.json`` with a BPE model, read on the driver.
    """
    content = _content(tokenizer or default_tokenizer())
    return docs.select("doc_id", "text").mapInArrow(partial(_tokens, content=content), "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): token count, digest of the ids and digest of the decoded text.

    The ids' digest is over decimal numbers joined by a space, the text's over
    UTF-8. A null text counts as empty; rows that repeat an id stay apart.
    """
    content = _content(tokenizer or default_tokenizer())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digests, content=content),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
