"""Token counts under a unigram model, computed once per shared word beginning.

A text is cut into pre-tokens, and each is segmented into the vocabulary pieces
with the best total score. The best score of a word's first i bytes depends on
these bytes only, so it is computed once for all words that begin with them: the
words of a task form a trie whose nodes hold the forward scores.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that byte-level rank files are published with.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Counts of so many distinct pre-tokens are kept in a task; that bounds its memory and changes no count.
MOST_KEPT = 1_000_000
#: Texts are counted together until they have so many pre-tokens.
CUT_TOGETHER = 2_000_000


def read_scores(rank_file: str) -> dict[bytes, float]:
    """Log-probability of each piece of a rank file, by Zipf's law: the r-th piece has a share of 1 / r.

    Lines hold a piece in base64 and its rank. Rank files state no probabilities,
    and none are trained here.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = np.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: float(-np.log(r + 1) - total) for piece, r in ranks.items()}


class PreTokenTrie:
    """Counts the tokens of pre-tokens by walking the trie that they form.

    The trie is walked depth first, which is the order of the sorted words. So
    only the forward scores of the current branch are held, and a word begins
    with those that it shares with the one before.
    """

    def __init__(self, scores: dict[bytes, float]):
        # Pieces by their ends: what ends no piece is missing, what only ends one has None.
        self.endings: dict[bytes, float | None] = {p[i:]: None for p in scores for i in range(len(p))}
        self.endings.update(scores)
        # A byte that is no piece costs more than any piece.
        self.unknown = min(scores.values(), default=0.0) - 10
        self.terminal: dict[str, int] = {}

    def insert(self, pre_tokens: set[str]) -> None:
        """Add the token counts of ``pre_tokens`` to ``terminal``; among equal scores the fewest tokens count."""
        ending, unknown = self.endings.get, self.unknown
        best, tokens, before = [0.0], [0], b""
        for word, pre_token in sorted((w.encode("utf-8", "surrogatepass"), w) for w in pre_tokens):
            shared = 0
            for one, two in zip(word, before):
                if one != two:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                begin = end - 1
                top, fewest = best[begin] + unknown, tokens[begin] + 1
                while begin >= 0 and (score := ending(word[begin:end], 0.0)) != 0.0:
                    if score is not None:
                        score += best[begin]
                        if score > top or score == top and tokens[begin] + 1 < fewest:
                            top, fewest = score, tokens[begin] + 1
                    begin -= 1
                best.append(top)
                tokens.append(fewest)
            self.terminal[pre_token] = tokens[-1]
            before = word

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its pre-tokens."""
        if len(self.terminal) > MOST_KEPT:
            self.terminal = {}
        self.insert({w for text in texts for w in text} - self.terminal.keys())
        return [sum(map(self.terminal.__getitem__, text)) for text in texts]


def count_tokens(docs: DataFrame, scores: dict[bytes, float], pre_tokens: str = PRE_TOKENS) -> DataFrame:
    """``docs`` with ``n_tokens`` (long) after its own columns; a column of that name is replaced.

    The whole ``text`` counts. NULL and empty texts have 0 tokens. No rows give
    no rows. Documents stay where they are: nothing is shuffled.
    """
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, cut = PreTokenTrie(shared.value), regex.compile(pre_tokens)
        for batch in batches:
            n: list[int] = []
            held, size = [], 0
            for text in batch.column("text"):
                held.append(cut.findall(text.as_py() or ""))
                size += len(held[-1])
                if size > CUT_TOGETHER:
                    n += trie.count(held)
                    held, size = [], 0
            n += trie.count(held)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())], [*batch.schema.names, "n_tokens"])

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(count, T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))
