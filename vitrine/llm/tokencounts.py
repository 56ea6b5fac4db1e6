"""Token counts of whole texts under a unigram model, without producing the tokens.

The best segmentation of a word extends the best segmentations of its prefixes,
so words that share a prefix share that work. The distinct words of a batch are
visited in sorted order, which walks their trie depth first: the scores on the
path from the root are kept, and only the part that a word does not share with
the one before is computed. The count where a word ends is stored for later
batches.
"""

from __future__ import annotations

import json
import math
import os
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import LONG_SLICE_BYTES, row_slices
from vitrine.session import ship_package

START = "▁"  # stands before every word, as in the vocabulary's pieces


def read_pieces(path: str | None = None) -> dict[str, float]:
    """The pieces of a sentencepiece vocabulary with log probabilities; by default that of ``TOKENIZER_DIR``.

    The vocabulary lists its pieces from frequent to rare, so probabilities follow
    Zipf's law over that order.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    # single characters are listed last whatever their frequency; they rank with the middle
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {p: -math.log((len(pieces) // 2 if len(p) == 1 else i) + 1) - total for i, p in enumerate(pieces)}


class UnigramCounter:
    """Tokens per word. A character outside the vocabulary counts as its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float], max_words: int = 1_000_000):
        self.pieces, self.max_words = pieces, max_words
        self.longest = max(map(len, pieces), default=1)
        self.byte = min(pieces.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.counts) > self.max_words:
            self.counts.clear()
        path, before = [(0.0, 0)], ""  # for each prefix: the best score, and minus its number of tokens
        for word in sorted(words.difference(self.counts)):
            marked = START + word
            del path[len(commonprefix((before, marked))) + 1:]
            for end in range(len(path), len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "replace"))
                score, tokens = path[end - 1]
                best = score + size * self.byte, tokens - size
                for start in range(max(0, end - self.longest), end):
                    piece = self.pieces.get(marked[start:end])
                    if piece is not None:
                        score, tokens = path[start]
                        best = max(best, (score + piece, tokens - 1))
                path.append(best)
            self.counts[word] = -path[-1][1]
            before = marked

    def count(self, texts: list[str | None]) -> list[int]:
        split = [(t or "").split() for t in texts]
        self.learn(set().union(*split))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def worker_counter(pieces: str) -> UnigramCounter:
    """One counter per Python worker, kept from task to task; the pieces come as JSON."""
    return UnigramCounter(json.loads(pieces))


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens in the whole of ``text`` under the given unigram model.

    Words are what white space separates. Null and empty texts have none. A column
    of that name is replaced; all others, and repeated rows, stay.
    """
    ship_package(docs.sparkSession)
    definition = json.dumps(pieces)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        out = []
        for rows in row_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", LONG_SLICE_BYTES):
            out += worker_counter(definition).count(rows.column(0).to_pylist())
        return pa.array(out, pa.int64())

    return docs.withColumn("n_tokens", count(F.col("text").cast("string")))
