"""Byte-level BPE: encode texts to token ids and decode them back, exactly as merging would.

Merging pair by pair costs more than linear time in a long word. The encoder here
instead looks tokens up: the trie of an Aho-Corasick automaton, whose letters are the
bytes read as Latin-1, gives the longest token at each place, and the encoder steps
back to a shorter one when two neighbours could not stand side by side after
merging. Whether two tokens can is remembered, since the same pairs recur.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Words whose ids a Python worker remembers; the oldest half goes when it is full.
WORD_CACHE = 200_000
#: Pairs of tokens of which it remembers whether they can be neighbours.
PAIR_CACHE = 300_000
#: Texts whose ids are returned together.
AT_ONCE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id from a rank file (base64 token and id on each line).

    The file is read where the job starts; workers get its content with the job.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Memo(dict):
    """A dict that computes missing entries and forgets its oldest half at ``size``."""

    def __init__(self, compute, size: int):
        super().__init__()
        self._compute, self._size = compute, size

    def __missing__(self, key):
        if len(self) >= self._size:
            for old in list(self)[: self._size // 2]:
                del self[old]
        value = self[key] = self._compute(key)
        return value


class _Table:
    """Byte strings by id, laid end to end so that many can be joined at once."""

    def __init__(self, strings: dict[int, bytes]):
        self._flat = np.frombuffer(b"".join(strings.values()), np.uint8)
        self._size = np.zeros(max(strings) + 1, np.int64)
        self._size[list(strings)] = [len(s) for s in strings.values()]
        self._start = np.zeros_like(self._size)
        self._start[list(strings)] = np.cumsum([0, *map(len, strings.values())])[:-1]

    def join(self, ids) -> bytes:
        ids = np.asarray(ids, np.int64)
        size = self._size[ids]
        ends = np.cumsum(size)
        shift = self._start[ids] - ends + size
        return self._flat[np.repeat(shift, size) + np.arange(ends[-1] if len(ids) else 0)].tobytes()


class BytePairTokenizer:
    """Encodes text to the ids that rank-ordered merging gives, and decodes ids.

    ``split_pattern`` cuts a text into words that never merge with each other.
    """

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"{len(missing)} single bytes have no token, so some texts can't be encoded")
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._token_table = _Table(self._bytes)
        self._decimal_table = _Table({rank: b"%d " % rank for rank in self._bytes})
        self._split = regex.compile(split_pattern)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._adjacent = _Memo(self._compatible, PAIR_CACHE)
        self._shorter: dict[int, int] = {}  # the next shorter token with which a token begins
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._reach = max(map(len, ranks))
        self._known: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        mergeable = {
            token: rank for token, rank in sorted(ranks.items(), key=lambda item: item[1]) if self._add_halves(token, rank)
        }
        for token, rank in mergeable.items():
            self._known[token.decode("latin-1")] = rank
            prefixes = (mergeable.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next((r for r in prefixes if r is not None), -1)
        for token in self._known:
            self._automaton.add_word(token)
        self._words = _Memo(self._encode_word, WORD_CACHE)

    def _add_halves(self, token: bytes, rank: int) -> bool:
        """Record which two tokens merge into this one; False if merging never makes it."""
        if len(token) == 1:
            return True
        for cut in range(1, len(token)):
            left, right = self._ranks.get(token[:cut], rank), self._ranks.get(token[cut:], rank)
            if max(left, right) < rank and self._compatible((left, right)):
                self._halves[rank] = left, right
                self._merged[left, right] = rank
                return True
        return False

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves these neighbours apart.

        Undo both tokens' merges from the latest to the earliest. At each point the two
        pieces at the seam stood side by side until one of them merged into its own
        token; if the seam's merge comes before that, the neighbours can't both exist.
        Of equal merges the left one comes first.
        """
        left, right = pair
        left_until = right_until = 1 << 60
        while True:
            seam = self._merged.get((left, right))
            if seam is not None and seam < left_until and seam <= right_until:
                return False
            halves_l, halves_r = self._halves.get(left), self._halves.get(right)
            if halves_l and (not halves_r or left > right):
                left_until, left = left, halves_l[1]
            elif halves_r:
                right_until, right = right, halves_r[0]
            else:
                return True

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word, packed as 32-bit integers."""
        data = word.encode("utf-8", "replace")
        if (whole := self._ranks.get(data)) is not None:
            return array("i", (whole,)).tobytes()
        letters, size, reach = data.decode("latin-1"), len(data), self._reach
        sizes, adjacent, shorter, known = self._sizes, self._adjacent, self._shorter, self._known
        longest_prefix = self._automaton.longest_prefix
        dead = set()  # places from which no valid rest was found
        ids: list[int] = []
        last, place, token = -1, 0, -1
        while place < size:
            if token < 0:  # the longest token that starts here
                ahead = letters[place : place + reach]
                length = longest_prefix(ahead)
                while (token := known.get(ahead[:length], -1)) < 0:
                    length -= 1
            while place + sizes[token] in dead or (last >= 0 and not adjacent[last, token]):
                token = shorter[token]
                while token < 0:  # none fits: step back and shorten the one before
                    dead.add(place)
                    token = ids.pop()
                    place -= sizes[token]
                    last = ids[-1] if ids else -1
                    token = shorter[token]
            ids.append(token)
            place += sizes[token]
            last, token = token, -1
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for an empty or missing text."""
        return np.frombuffer(b"".join(map(self._words.__getitem__, self._split.findall(text or ""))), np.int32)

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return self._token_table.join(ids)

    def decimal(self, ids) -> bytes:
        """The ids as decimal numbers joined by one space."""
        return self._decimal_table.join(ids)[:-1]

    def __reduce__(self):
        return BytePairTokenizer, (self._ranks, self._split.pattern)


def encode(spark: SparkSession, tokenizer: BytePairTokenizer, text: Column) -> Column:
    """Token ids (array of int) of each text; an empty array for an empty or missing one."""
    shared = spark.sparkContext.broadcast(tokenizer)  # bounded by the vocabulary

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            for start in range(0, len(batch), AT_ONCE):  # so that few ids wait to leave the worker
                yield pd.Series([shared.value.encode(t) for t in batch.iloc[start : start + AT_ONCE]], dtype=object)

    return ids(text)


def decode(spark: SparkSession, tokenizer: BytePairTokenizer, ids: Column) -> Column:
    """The bytes (binary) that each array of token ids stands for; empty for none."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("binary")
    def data(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in arrays:
            yield pd.Series([shared.value.decode(() if a is None else a) for a in batch], dtype=object)

    return data(ids)


def round_trip(spark: SparkSession, tokenizer: BytePairTokenizer, text: Column) -> Column:
    """Encode each text, decode its ids, and describe both without moving them.

    Returns a struct: ``n_tokens``; ``ids_sha256``, of the decimal ids joined by one
    space; ``decoded_sha256``, of the decoded bytes. Two runs or two tokenizer versions
    can be compared by it at the cost of a few bytes a document.
    """
    shared = spark.sparkContext.broadcast(tokenizer)

    def digests(text: str | None) -> tuple[int, str, str]:
        ids = shared.value.encode(text)
        digest = [hashlib.sha256(data).hexdigest() for data in (shared.value.decimal(ids), shared.value.decode(ids))]
        return len(ids), *digest

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def described(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(map(digests, batch), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return described(text)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    Rows: one per document, repeated ones too. A missing text counts as empty: no
    tokens, and the digests of nothing. Other columns of ``documents`` aren't read.
    ``tokenizer_dir`` holds the rank file; by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = BytePairTokenizer(read_ranks(os.path.join(folder, RANK_FILE)))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", round_trip(spark, tokenizer, documents["text"]).alias("d")).select("doc_id", "d.*")
