"""Encodes and decodes text with an automaton compiled from a BPE's merges.

A state is the token read last; an arc carries the next token. Merges are compiled one after the other, each by
one gadget. Merge ``u v -> w`` cuts the arc from ``u`` to ``v`` and adds the state ``w``: it is entered from
wherever ``u`` was, and left by the arcs that ``v`` had then. In the end exactly the encodings that the merges
produce can be read, so a word has one path, which is its encoding.

Copied arcs are not spelled out, which would take billions of them. The table holds each state's gadget: when it
was added, and from which two states. Whether an arc exists follows from the gadgets that touched it, a few steps
each time. A trie of the tokens' letters gives the arcs that a word can take next, the longest first.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.tables import id_and_text, read_table, small_blocks

ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
LATIN_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Latin letters and common punctuation, which need no normal form and which all Unicode versions know.
LATIN = re.compile(r"[\x00-\u024F\u2010-\u2027\u20AC]*")
WORD_END = "</w>"
END = 256  # follows the bytes of a word
MOST_BYTES = 64 << 20
ARCS = 1 << 20


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class MergeAutomaton(dict):
    """Maps a word to its ids as little-endian 32 bits and to its decoded labels.

    Words are kept on first use, up to about ``MOST_BYTES``; then all are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        stored = json.loads(tokenizer.to_str())
        vocabulary, merges = stored["model"]["vocab"], [tuple(pair) for pair in stored["model"]["merges"]]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.held = 0
        states = max(vocabulary.values()) + 1
        self.labels = [b""] * states
        # The gadgets: when a state was added, and from which two; and when the arc between two states was cut.
        self.added, self.left, self.right = [-1] * states, [-1] * states, [-1] * states
        self.cut: dict[int, int] = {}
        for time, (u, v) in enumerate(merges):
            w = vocabulary[u + v]
            self.added[w], self.left[w], self.right[w] = time, vocabulary[u], vocabulary[v]
            self.cut[vocabulary[u] << 20 | vocabulary[v]] = time
        self.arcs = array("q", [-1]) * ARCS  # answers found before, one for each slot
        # The trie: from a node, by a byte or the end of a word, to the next node, and the token that ends at a node.
        value = {letter: b for b, letter in enumerate(byte_letters())}
        self.next: dict[int, int] = {}
        self.ends, self.size, self.shorter = [-1], [0] * states, [-1] * states
        for token, state in sorted(vocabulary.items(), key=lambda item: len(item[0])):
            codes = [value[c] for c in token.removesuffix(WORD_END)] + [END] * token.endswith(WORD_END)
            node, last = 0, -1
            for code in codes:
                last = self.ends[node] if self.ends[node] >= 0 else last
                node = self.next.setdefault(node << 9 | code, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(-1)
            self.ends[node], self.size[state], self.shorter[state], self.labels[state] = state, len(codes), last, token.encode()

    def _has_arc(self, last: int, token: int) -> bool:
        """Whether ``token`` can be read after ``last`` once all gadgets are in place."""
        slot, key = (last * 40503 + token) % ARCS, last << 20 | token
        if self.arcs[slot] >> 1 == key:
            return bool(self.arcs[slot] & 1)
        before, found = len(self.added), False
        while self.cut.get(last << 20 | token, before) >= before:
            # The younger state has its arcs from an older one, as they were when it was added.
            if self.added[last] < 0 and self.added[token] < 0:
                found = True
                break
            if self.added[last] > self.added[token]:
                last, before = self.right[last], self.added[last]
            else:
                token, before = self.left[token], self.added[token] + 1
        self.arcs[slot] = key << 1 | found
        return found

    def path(self, word: str) -> list[int]:
        """The states of the one path that spells ``word``.

        The longest token is tried first. There is one path to each place in the word, so a place that led
        nowhere is never tried again.
        """
        codes = [*word.encode(), END]
        path: list[int] = []
        dead = bytearray(len(codes) + 1)
        at, token = 0, self._longest(codes, 0)
        while at < len(codes):
            while token >= 0 and (dead[at + self.size[token]] or (path and not self._has_arc(path[-1], token))):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at += self.size[token]
                token = self._longest(codes, at)
            elif path:
                dead[at] = 1
                token = path.pop()
                at -= self.size[token]
                token = self.shorter[token]
            else:
                raise ValueError(f"the vocabulary can't spell {word[:100]!r}")
        return path

    def _longest(self, codes: list[int], at: int) -> int:
        node, found = 0, -1
        for code in codes[at : at + 64] if len(codes) > 64 else codes[at:]:
            node = self.next.get(node << 9 | code, 0)
            if not node:
                break
            if self.ends[node] >= 0:
                found = self.ends[node]
        return found

    def __missing__(self, word: str) -> tuple[bytes, bytes]:
        path = self.path(word)
        entry = array("I", path).tobytes(), b" ".join([self.labels[t] for t in path])
        size = 300 + len(word) + len(entry[0]) + len(entry[1])  # with what Python adds
        if size < MOST_BYTES // 1000:
            if self.held > MOST_BYTES:
                self.clear()
                self.held = 0
            self.held += size
            self[word] = entry
        return entry

    def words(self, text: str) -> list[str]:
        """The words of a text in lower case. What isn't plain Latin text is left to the tokenizer's own rules."""
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        if LATIN.fullmatch(text):
            return LATIN_WORDS.findall(text.lower())
        text = self.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The ids of ``text``, and the text that they decode to: the labels of the arcs, one space between them."""
        if any(mark in text for mark in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        else:
            parts = [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append((self.special[part].to_bytes(4, "little"), part.encode()))
            elif part:
                found += [self[word] for word in self.words(part)]
        return b"".join([ids for ids, _ in found]), b" ".join([labels for _, labels in found])


@lru_cache(maxsize=1)
def load_automaton(path: str) -> MergeAutomaton:
    return MergeAutomaton(Tokenizer.from_file(path))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, the ids of the whole text (little-endian 32 bits) and the UTF-8 text decoded from them.

    ``tokenizer`` is the path of a word-level BPE file on every machine. Empty and null texts have no
    ids and decode to an empty text; repeated rows are encoded each; an empty table gives no rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = load_automaton(tokenizer)
        for batch in small_blocks(batches, "text"):
            found = [automaton.encode(text) for text in batch.column("text").to_pylist()]
            ids, decoded = (pa.array([x[k] for x in found], pa.binary()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return id_and_text(docs).mapInArrow(encoded, "doc_id long, ids binary, decoded binary")


def encode_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, source_dir, "documents"), tokenizer)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
