"""Token ids of whole texts from the ``tokenizers`` library, with a memory of words already encoded.

The vocabulary file must describe a byte-level BPE tokenizer that splits words before spaces.
"""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

VOCABULARY = "byte_bpe_50k.json"
_MEMO_WORDS = 200_000
_MEMO_LETTERS = 40
#: Letters below this one have been letters in every Unicode version.
_KNOWN_LETTERS = "ɐ"


def vocabulary_file(path: str | None = None) -> str:
    """The given file, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the
    others for the letters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class TextEncoder:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers.

    A space between a word and the next one always starts a new token, so the piece from one space to the
    next gives the same ids alone as inside the text. Pieces are looked up, and the library encodes those
    not yet seen. It gets the whole text where a piece is empty or begins with white space, because a run
    of white space is split by what follows it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._letters = dict(enumerate(byte_letters()))
        self._memo: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        return [self._text(text) if text else b"" for text in texts]

    def _text(self, text: str) -> bytes:
        words = text.split(" ")
        first = words[0]
        words[0] = "the"  # looked up with a space before it, unlike the first word; replaced below
        ids = list(map(self._memo.get, words))
        if None in ids:
            unseen = {w for w, x in zip(words, ids) if x is None}
            if any(not w or w[0].isspace() for w in unseen):
                return self._ask([text])[0]
            known = self._learn(unseen)
            ids = [known[w] if x is None else x for w, x in zip(words, ids)]
        ids[0] = self._ask([first])[0] if first else b""
        return b"".join(ids)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        known, others, memo = {}, [], self._memo
        room = _MEMO_WORDS - len(memo)
        for word in words:
            core = word.rstrip(string.punctuation)
            if core.isalpha() and (core.isascii() or max(core) < _KNOWN_LETTERS):
                ids = memo.get(core)
                if ids is None:
                    ids = self._word(core)
                    if room > 0 and len(core) <= _MEMO_LETTERS:
                        memo[core] = ids
                        room -= 1
                known[word] = ids if core == word else ids + self._mark(word[len(core):])
            else:
                others.append(word)
        known.update(zip(others, self._ask([" " + w for w in others])))
        # Half of the memory is left to plain words, which serve every form they occur in.
        if room > _MEMO_WORDS // 2:
            memo.update((w, x) for w, x in known.items() if len(w) <= _MEMO_LETTERS)
        return known

    def _word(self, word: str) -> bytes:
        """Ids of a word of letters after a space: the library's merges alone, as it is not split further."""
        if word.isascii():
            data = self._letters[32] + word
        else:
            data = (" " + word).encode().decode("latin-1").translate(self._letters)
        return array("I", [x.id for x in self._library.model.tokenize(data)]).tobytes()

    def _mark(self, marks: str) -> bytes:
        """Ids of punctuation after a word."""
        ids = self._marks.get(marks)
        if ids is None:
            ids = self._ask([marks])[0]
            if len(self._marks) < _MEMO_WORDS and len(marks) <= _MEMO_LETTERS:
                self._marks[marks] = ids
        return ids

    def _ask(self, texts: list[str]) -> list[bytes]:
        out = []
        for start in range(0, len(texts), 1000):
            found = self._library.encode_batch_fast(texts[start : start + 1000], add_special_tokens=False)
            out += [array("I", x.ids).tobytes() for x in found]
        return out


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process; Spark keeps worker processes, so it serves many tasks."""
    return TextEncoder(path)
