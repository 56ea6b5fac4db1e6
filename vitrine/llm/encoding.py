"""Token ids of whole texts, with every distinct word encoded once per worker.

Running a tokenizer over running text spends most of its time on words seen
before. For tokenizers that lower-case and never join words across white
space, the ids of a text are the ids of its words one after the other, so a
worker keeps the ids of known words and calls the tokenizer for new ones.
Any other tokenizer, and any text that spells out a special token, is encoded
whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from vitrine.llm.batches import LOWER, WHITE_SPACE, utf8_buffer

LETTER = np.array([chr(c) in "abcdefghijklmnopqrstuvwxyz" for c in range(256)])
PUNCTUATION = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])
GROUP = 64


def words_of(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of all texts, and the first word of each text plus their number.

    Words end at white space and before ASCII punctuation that follows an ASCII
    letter, where the tokenizer splits too.
    """
    raw, offsets = utf8_buffer(pa.array(texts, pa.large_utf8()))
    data, inside = LOWER[raw], ~WHITE_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (PUNCTUATION[data[1:]] & LETTER[data[:-1]])
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    letters = data[inside]
    ends = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words.dictionary_encode(), np.searchsorted(np.flatnonzero(first), offsets)


class WordEncoder:
    """Texts to little-endian unsigned 32-bit ids.

    ``max_words`` bounds the memory: a full cache is emptied and filled anew.
    """

    def __init__(self, definition: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        suffix = spec["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix) and '"Lowercase"' in json.dumps(spec["normalizer"])
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if self.by_word:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        whole = [not self.by_word or any(s in d for s in self.special) for d in ((t or "").encode().lower() for t in texts)]
        words, bounds = words_of([None if w else t for t, w in zip(texts, whole)])
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        new = [word for word, ids in zip(distinct, found) if ids is None]
        if len(self.known) + len(new) > self.max_words:
            self.known.clear()
            new = distinct
        if new:
            self._learn(new)
            found = [self.known[word] if ids is None else ids for word, ids in zip(distinct, found)]
        _, ends, data = pa.array(found, pa.large_binary()).take(words.indices).buffers()
        cuts = np.frombuffer(ends, np.int64)[bounds].tolist()
        data = memoryview(data or b"")
        return [self._ids(self.tokenizer.encode(t, add_special_tokens=False).ids) if w and t else bytes(data[a:b])
                for t, w, a, b in zip(texts, whole, cuts, cuts[1:])]

    @staticmethod
    def _ids(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Words of letters are encoded many at a time, as a last piece marks the end of each."""
        plain, rest = [], []
        for word in words:
            (plain if word.isalpha() or word.decode().isalpha() else rest).append(word)
        groups = [plain[at:at + GROUP] for at in range(0, len(plain), GROUP)]
        lines = [b" ".join(group).decode() for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.known.update(zip(group, (data[a:b] for a, b in zip([0, *ends], ends))))
            else:
                rest += group
        for word, found in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)):
            self.known[word] = self._ids(found.ids)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's text, which travels to the tasks; by default the word-level BPE file of ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()
