"""Packs tokenized documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows. The remainders of a block of
documents are then placed, longest first, each into the open window with the least room that still
holds it. A segment tree over the remaining room finds that window. Blocks are packed where their
documents are read, so no text or token moves between machines.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.tables import id_and_text, read_table, small_blocks

WINDOW = 1024
END_OF_DOCUMENT = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


#: Runs of white space from this length on are left to a slower encoder, as the fast one fails on very long ones.
LONG_BLANK = 50_000
BLANKS = re.compile(r"\s{%d}" % LONG_BLANK)


@lru_cache(maxsize=2)
def patient_encoder(path: str) -> Tokenizer:
    encoder = Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE stored in a tokenizers file, ready for fast encoding."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> np.ndarray:
    """The ids of ``text``, and the end of the document."""
    encoder = byte_encoder(path)
    if len(text) >= LONG_BLANK and BLANKS.search(text):
        ids = patient_encoder(path).encode(text, add_special_tokens=False).ids
    elif any(mark in text for mark in encoder.special_tokens_set):
        ids = encoder.encode(text, allowed_special="all")
    else:
        ids = encoder.encode_ordinary(text)
    return np.array([*ids, END_OF_DOCUMENT], dtype="<u4")


class OpenWindows:
    """Open windows by remaining room; each node of the tree counts the windows below it."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.at[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The tightest window with room for ``length``, and its room; None if none is open."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.at[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Windows of at most ``size``, each the list of positions in ``lengths`` that it holds."""
    windows: list[list[int]] = []
    tree = OpenWindows(size)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = len(windows), size
            windows.append([])
        window, room = found
        windows[window].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], window)
    return windows


def sequence_lengths(filled: int, size: int, most_padding: int) -> list[int]:
    """How a window's tokens are divided: one padded sequence, or powers of two if padding would be high."""
    lengths = []
    while filled and (size - filled > most_padding or lengths):
        lengths.append(1 << (filled.bit_length() - 1))
        filled -= lengths[-1]
    return lengths + [filled] * bool(filled)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, most_padding: int = 16, block_tokens: int = 4_000_000) -> DataFrame:
    """One row per piece of a document, with its ids (little-endian 32 bits) and its place in a sequence.

    ``tokenizer`` is the path of a byte-level BPE file on every machine. Each document ends with id 0.
    A sequence that lacks over ``most_padding`` tokens is divided into sequences whose lengths are
    powers of two, which need no padding. ``block_tokens`` bounds a task's memory. Empty and null
    texts give the single end token; repeated rows are packed each; an empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        block: list[tuple[int | None, np.ndarray]] = []
        held = 0

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            pieces = [(k, s, min(window, len(ids) - s)) for k, (_, ids) in enumerate(block) for s in range(0, len(ids), window)]
            rows = []
            for members in best_fit([length for _, _, length in pieces], window):
                ends = sequence_lengths(sum(pieces[i][2] for i in members), window, most_padding)
                room, offset = ends.pop(0), 0
                for k, start, length in (pieces[i] for i in members):
                    doc_id, ids = block[k]
                    while length:
                        if not room:
                            sequence, room, offset = sequence + 1, ends.pop(0), 0
                        part = min(room, length)
                        rows.append((doc_id, start, part, len(ids), sequence, offset, ids[start : start + part].tobytes()))
                        start, length, room, offset = start + part, length - part, room - part, offset + part
                sequence += 1
            columns = zip(*rows, strict=True)
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in small_blocks(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                block.append((doc_id, encode(tokenizer, text)))
                held += len(block[-1][1])
                if held >= block_tokens:
                    yield placed()
                    block, held = [], 0
        if block:
            yield placed()

    return id_and_text(docs).mapInArrow(packed, PIECES)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, source_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
