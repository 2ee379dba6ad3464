"""Byte-pair encoding as a transducer that reads a text once and merges a bounded part of it at a time.

The merge list fixes how far a later byte can reach back into tokens already formed. Once that many bytes
follow a token it is final and can be emitted, so merging needs the same memory for a run of any length. The text
itself and its ids are held whole, as they are values of a row. Decoding feeds the bytes of each id to an incremental
UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import heapq
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tokens import byte_letters, vocabulary_file

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_MEMO_WORDS = 600_000
_MEMO_LETTERS = 40
_SHORT = 64
_CHUNK = 1 << 16


class BytePairs:
    """Vocabulary, merges and the lookahead that makes a token final."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()}
        self.bytes_of = {i: token for token, i in vocabulary.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.first = [vocabulary[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (bytes(map(to_byte.__getitem__, part)) for part in pair)
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        self.lookahead = self._sufficient_lookahead()
        self._memo: dict[str, bytes] = {}
        self._specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def _sufficient_lookahead(self) -> int:
        """Bytes after which no continuation can change a token.

        Take two texts that agree up to some byte. As merges are applied by rank, the place where their
        tokens start to differ moves left only when the last common token merges with the first differing
        one in one text alone. ``reach`` bounds, for each token that can start at that place, how far the
        place lies before the first differing byte; a merge (a, b) moves it by the length of a.
        """
        reach = {i: len(token) for i, token in self.bytes_of.items()}
        for (a, b), (_, merged) in self.merges.items():
            far = max(len(self.bytes_of[a]) + reach[b], reach[a])
            reach[a] = far
            reach[merged] = max(reach[merged], far)
        return max(reach.values())

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a run of bytes: the pair of lowest rank is merged first, the leftmost of equal ones."""
        ids = [self.first[b] for b in data]
        return self._merge_short(ids) if len(ids) <= _SHORT else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        find, none = self.merges.get, (1 << 60, 0)
        pairs = [find(pair, none) for pair in zip(ids, ids[1:])]
        while pairs:
            best = min(pairs)
            if best is none:
                break
            at = pairs.index(best)
            ids[at : at + 2] = [best[1]]
            del pairs[at]
            if at:
                pairs[at - 1] = find((ids[at - 1], ids[at]), none)
            if at < len(pairs):
                pairs[at] = find((ids[at], ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        find, end = self.merges.get, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(hit[0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (hit := find(pair))]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= end or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = find(pair)[1], -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (hit := find((ids[a], ids[b]))):
                    heapq.heappush(heap, (hit[0], a, (ids[a], ids[b])))
        return [x for x in ids if x >= 0]

    def run_tokens(self, data: bytes) -> Iterator[int]:
        """Tokens of one run that is not split, emitted as soon as the bytes seen make them final."""
        window, start = 4 * self.lookahead, 0
        while len(data) - start > window:
            final = window - self.lookahead
            for token in self.merged(data[start : start + window]):
                final -= len(self.bytes_of[token])
                if final < 0:
                    break
                start += len(self.bytes_of[token])
                yield token
        yield from self.merged(data[start:])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        A space between two words always starts a new token. The piece from one such space to the next is
        looked up among the first ones seen, and run through the transducer otherwise.
        """
        words = text.split(" ")
        rest = words[1:]
        ids = list(map(self._memo.get, rest))
        if None in ids:
            if any(not w or w[0].isspace() for w, x in zip(rest, ids) if x is None):
                return self._transduce(text)  # the split of a run of white space depends on what follows it
            ids = [self._piece(w) if x is None else x for w, x in zip(rest, ids)]
        return self._transduce(words[0]) + b"".join(ids)

    def _piece(self, word: str) -> bytes:
        ids = self._memo.get(word)
        if ids is None:
            ids = self._transduce(" " + word)
            if len(self._memo) < _MEMO_WORDS and len(word) <= _MEMO_LETTERS:
                self._memo[word] = ids
        return ids

    def _transduce(self, text: str) -> bytes:
        out, at = array("I"), 0
        for special in self._specials.finditer(text):
            self._plain(text[at : special.start()], out)
            out.append(self.special[special[0]])
            at = special.end()
        self._plain(text[at:], out)
        return out.tobytes()

    def _plain(self, text: str, out: array) -> None:
        for part in SPLIT.finditer(text):
            data = part[0].encode("utf-8", "surrogatepass")
            out.extend(self.merged(data) if len(data) <= _SHORT else self.run_tokens(data))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece; bytes that are no UTF-8 give the replacement character."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while part := b"".join(map(self.bytes_of.__getitem__, islice(ids, _CHUNK))):
            yield decoder.decode(part)
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of this process; Spark keeps worker processes, so it serves many tasks."""
    return BytePairs(path)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     vocabulary: str | None = None) -> DataFrame:
    """(id, ids): the ids of every whole text, packed as little-endian unsigned 32-bit integers.

    Strings of special tokens in a text give their ids. A null text counts as empty and has no ids. One
    row per input row, repeated ones included, in their order; a null id stays null. Other columns are
    ignored.
    """
    path = vocabulary_file(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [pairs.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, ids binary")


def decode_documents(encoded: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """(id, ids, text): the text of packed ids; null ids count as none."""
    path = vocabulary_file(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = ["".join(pairs.decode(array("I", ids or b""))) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids binary, text string")
