"""Byte-pair encoding and decoding in batched merge rounds.

The symbols of many words lie in one flat array. A round looks up the rank of every
neighbouring pair by binary search in the sorted pair keys, merges the pair of lowest
rank in each word, and drops the words that have no pair left. Each distinct word is
encoded once while a bounded cache holds it; whole texts are then put together from
the ids of their words, and decoded texts from the tokens of their ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import spans, text_blocks, word_hashes

CACHE_WORDS = 1_000_000
BLOCK_BYTES = 1 << 20
"""Texts are encoded in blocks of about this size."""
_NO_PAIR = np.int64(2**40)
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
"""The pieces of a text that are encoded apart, and the line feeds that part words here."""


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordTokenizer:
    """Encodes and decodes with the vocabulary of a lower-casing word-end BPE file.

    ``path`` is a tokenizer file in JSON whose words end in a suffix. White space
    separates words and is not encoded; text is put in NFC and lower case first. The
    special tokens' own strings in a text become their ids.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        suffix = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        characters = _byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters])
        self.final = np.array([vocabulary[c + suffix] for c in characters])
        self.width = len(self.tokens) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges])
        made = np.array([vocabulary[a + b] for a, b in merges])
        born = np.full(self.width, -1)
        born[made] = np.arange(len(made))
        if len(np.unique(made)) < len(made) or (born[keys // self.width] >= np.arange(len(made))).any() or (born[keys % self.width] >= np.arange(len(made))).any():
            raise ValueError("each merge must make a new token from earlier ones")
        self.ranks = np.argsort(keys)
        self.keys, self.made = keys[self.ranks], made
        tokens = [self.tokens.get(i, "").encode() + b" " for i in range(self.width)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self._forget()

    def _forget(self) -> None:
        """Empty the cache: sorted hashes of words, and where the ids of each lie."""
        self.hashes, self.starts, self.lengths, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_PAIR)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the number of ids of each. Pieces are not empty."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(pieces)), counts)
        last = np.cumsum(counts) - 1
        symbols[last] = self.final[data[last]]
        # rank[i] belongs to the pair of symbols i and i + 1
        rank = np.full(len(symbols), _NO_PAIR)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        rank[same] = self._rank(symbols[same], symbols[same + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(starts, len(owner)))
            least = np.minimum.reduceat(rank, starts)
            ended = np.repeat(least == _NO_PAIR, lengths)
            if ended.any():
                done.append((owner[ended], symbols[ended]))
                stay = ~ended
                symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
                lengths, least = lengths[least < _NO_PAIR], least[least < _NO_PAIR]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(least, lengths))
            # Of overlapping pairs, as in "aaa", the first merges, then every second.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            if len(run) < len(at):
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            rank[at] = rank[at + 1]
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            at -= np.arange(len(at))
            for first in (at, at[at > 0] - 1):
                first = first[first + 1 < len(symbols)]
                first = first[owner[first] == owner[first + 1]]
                rank[first] = self._rank(symbols[first], symbols[first + 1])
        if not done:
            return np.empty(0, np.int64), counts
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))

    def _split(self, words: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The pieces of all words in a row, and the number of pieces of each word."""
        text = normalize("NFC", (b"\n".join(words) + b"\n").decode()).replace("Σ", "σ").lower()
        found = _PIECES.findall(text)
        ends = np.flatnonzero(np.fromiter(map("\n".__eq__, found), bool, len(found)))
        return [p for p in found if p != "\n"], np.diff(ends - np.arange(len(ends)), prepend=0)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each. Words hold no line feed."""
        pieces, sizes = self._split(words)
        ids, counts = self.encode_pieces([p.encode() for p in pieces])
        counts = np.diff(np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(sizes))])
        special = [i for i, w in enumerate(words) if b"<|" in w and self.split_special.search(w.decode())]
        if special:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in special:
                texts = self.split_special.split(words[i].decode())
                parts[i] = np.concatenate([[self.special[t]] if t in self.special else self.encode_words([t.encode()])[0] for t in texts if t])
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids.astype(np.uint32), counts

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a string column; null has none."""
        for _, _, data, bounds in text_blocks(column, BLOCK_BYTES):
            starts, ends, first = spans(data, bounds)
            hashes, example, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) > CACHE_WORDS:
                self._forget()
            at = np.searchsorted(self.hashes, hashes)
            known = at < len(self.hashes)
            known[known] = self.hashes[at[known]] == hashes[known]
            if not known.all():
                fresh, example = hashes[~known], example[~known]
                ids, counts = self.encode_words([data[a:b].tobytes() for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)])
                self.starts = np.insert(self.starts, at[~known], len(self.ids) + np.cumsum(counts) - counts)
                self.lengths = np.insert(self.lengths, at[~known], counts)
                self.hashes = np.insert(self.hashes, at[~known], fresh)
                self.ids = np.append(self.ids, ids)
                at = np.searchsorted(self.hashes, hashes)
            slot = at[word]
            lengths = self.lengths[slot]
            ids = _runs(self.ids, self.starts[slot], lengths)
            cuts = np.append(0, np.cumsum(lengths))[first].tolist()
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False))

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of the ids, parted by spaces, in UTF-8."""
        return _runs(self.token_bytes, self.token_starts[ids], self.token_lengths[ids])[:-1].tobytes()


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of values from each start, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def tokenized(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of every whole text and the text decoded from them.

    Returns the id, ``ids`` (little-endian 32-bit integers) and ``decoded``, one row per input
    row; null text counts as empty and has no ids. The tokenizer file must be readable
    on the driver, which sends its contents to the executors.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sent.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids = list(tokenizer.encode(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                                                  pa.array([tokenizer.decode(i) for i in ids], pa.binary()).cast(pa.string())], ["id", "ids", "decoded"])

    sent = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_path))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids binary, decoded string").withColumnRenamed("id", id_column)
