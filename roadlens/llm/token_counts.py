"""Token counts of documents by a unigram vocabulary.

A text is cut before every blank; each cut-off word (a pre-token, with the
blank as its first character) is split into vocabulary pieces so that the sum
of the pieces' log-probabilities is highest.  New pre-tokens are sorted and
walked as a trie: the forward scores of a prefix are computed once for all
words that share it, and a word's token count is read off at its end.
"""

from __future__ import annotations

import math
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadlens.llm.text_io import as_strings, groups, id_and_text

BLANK = "▁"


def rank_scores(model_path: str) -> dict[str, float]:
    """Log-probability of every piece of a piece vocabulary, by Zipf's law.

    The vocabulary lists pieces from the most to the least useful merge; rank
    r gets a probability in proportion to 1 / (r + 1).  Pieces for single
    bytes and control marks are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {piece: -math.log(r + 1) - total for r, piece in enumerate(pieces)}


class PieceTrie:
    """Token counts of words by the best-scoring split into pieces."""

    def __init__(self, scores: dict[str, float]):
        self.root: dict = {}
        for piece, score in scores.items():
            node = self.root
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = score
        # a character without a piece costs more than any piece; it counts as its bytes
        self.unknown = min(scores.values(), default=0.0) - 10.0

    def count(self, words: list[str]) -> dict[str, int]:
        """Counts of distinct words; ties go to fewer tokens."""
        root, unknown = self.root, self.unknown
        # by prefix length: best score, its token count, pieces still open there
        score, tokens, opened = [0.0], [0], [()]
        counts, before = {}, ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del score[shared + 1 :], tokens[shared + 1 :], opened[shared + 1 :]
            for at in range(shared, len(word)):
                char = word[at]
                best, fewest, still = -math.inf, 0, []
                for node, start in chain(opened[at], ((root, at),)):
                    node = node.get(char)
                    if node is None:
                        continue
                    still.append((node, start))
                    own = node.get("")
                    if own is not None:
                        own += score[start]
                        n = tokens[start] + 1
                        if own > best or own == best and n < fewest:
                            best, fewest = own, n
                if "" not in root.get(char, ()) and score[at] + unknown > best:
                    best = score[at] + unknown
                    fewest = tokens[at] + len(char.encode("utf-8", "replace"))
                score.append(best)
                tokens.append(fewest)
                opened.append(still)
            counts[word] = tokens[-1]
            before = word
        return counts


def count_tokens(
    docs: DataFrame,
    scores: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    words_kept: int = 1_000_000,
) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every whole text.

    ``scores`` holds the log-probability of each piece (the start of a word is
    written with U+2581).  A null or empty text has no words and no tokens;
    every row, repeated or not, gives one row.  Counts of the first
    ``words_kept`` distinct words a task meets stay in memory.
    """

    def count(batches):
        trie = PieceTrie(scores)
        known: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for texts in groups(as_strings(batch.column(1)), 1 << 24):
                split = [text.split(" ") if text else [] for text in texts]
                new = set(chain.from_iterable(split)).difference(known)
                fresh = {w[1:]: n for w, n in trie.count([BLANK + w for w in new]).items()}
                if len(known) + len(fresh) <= words_kept:
                    known.update(fresh)
                    fresh = known
                for words in split:
                    counts = list(map(fresh.get, words))
                    if None in counts:
                        counts = [known[w] if n is None else n for w, n in zip(words, counts)]
                    n_words.append(len(words))
                    n_tokens.append(sum(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    source = id_and_text(docs, id_col, text_col)
    schema = T.StructType([source.schema["doc_id"]])
    schema = schema.add("n_words", T.LongType()).add("n_tokens", T.LongType())
    return source.mapInArrow(count, schema)
