"""Language identification from subword pieces, summed over all segmentations.

Every language has its own probabilities of the pieces of one public
vocabulary.  A word's probability in a language is the sum over all ways to segment it, and a
text belongs to the language under which its words are likeliest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.llm.subwords import fit_weights, log_probabilities, vocabulary
from relgraph.llm.text import id_and_text
from relgraph.llm.wordtable import Remembered, blocks, split_words
from relgraph.session import stored

UNKNOWN = "und"
#: Labelled rows that the piece probabilities are learned from, about.
TRAINING_ROWS = 20_000
#: Signs such as fractions and circled digits, which regular expressions take for word characters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(0x20000)) if c.isnumeric() and not c.isalpha())
NO_LETTER = re.compile(rf"[\W\d_{NUMBER_SIGNS}]+")
#: Weight of one more word once a text is long; neighbouring words are not independent.
WORDS_THAT_COUNT = 50


def letters(text: str) -> bytes:
    """The lower-case letter runs of a text, parted by blanks."""
    return NO_LETTER.sub(" ", text.lower()).encode()


def language_words(labelled: DataFrame) -> DataFrame:
    """Words of each language (grp, word, n) in labelled texts (text, lang)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                counts: Counter[bytes] = Counter()
                for text in rows["text"]:
                    counts.update(letters(text).split())
                yield pd.DataFrame({"grp": lang, "word": list(counts), "n": list(counts.values())})

    return (labelled.mapInPandas(count, "grp string, word binary, n long")
            .groupBy("grp", "word").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Piece probabilities per language, remembering the words it has scored."""

    def __init__(self, vocabulary_file: str, names: tuple[str, ...], weights: bytes):
        self.names = names
        self.weights = np.frombuffer(weights).reshape(-1, len(names))
        self.vocabulary = vocabulary(vocabulary_file)
        self.words = Remembered(lambda words: list(log_probabilities(self.vocabulary, words, self.weights)))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability."""
        found, shares = [], []
        cleaned = [letters(t) for t in texts]
        for block in blocks(cleaned):
            words = split_words(cleaned[block])
            values, own = self.words.of(words)
            owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            table = np.array(values).reshape(-1, len(self.names))
            size = np.diff(words.bounds)
            total = np.stack([np.bincount(owner, table[own, i], len(size)) for i in range(len(self.names))], 1)
            total *= (np.minimum(size, WORDS_THAT_COUNT) / np.maximum(size, 1))[:, None]
            share = np.exp(total - total.max(1, keepdims=True))
            share /= share.sum(1, keepdims=True)
            best = total.argmax(1)
            found += [self.names[b] if n else UNKNOWN for b, n in zip(best, size, strict=True)]
            shares.append(np.where(size > 0, share[np.arange(len(best)), best], 0.0))
        return found, np.concatenate(shares) if shares else np.empty(0)


@lru_cache(maxsize=1)
def language_model(vocabulary_file: str, names: tuple[str, ...], weights: bytes) -> LanguageModel:
    return LanguageModel(vocabulary_file, names, weights)


def identify_languages(docs: DataFrame, vocabulary_file: str, trains: Column, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang",
                       training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The language of every text, learned from rows where ``trains`` holds and ``lang_col`` is set.

    Returns doc_id, lang_pred, score.  About ``training_rows`` labelled rows,
    picked by a hash of the id, teach the model; labels are not used otherwise.  A text
    that is null or has no letter is ``und`` with score 0, as is every text when no row is
    labelled; repeated rows get equal answers; an empty table gives an empty result.
    """
    labelled = docs.where(trains & docs[lang_col].isNotNull() & docs[text_col].isNotNull()).select(
        F.xxhash64(docs[id_col]).alias("pick"), docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang"))
    share = training_rows / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod("pick", F.lit(1_000_000)) < int(share * 1_000_000))
    counts = stored(language_words(labelled.select("text", "lang")), "language-words")
    fitted = fit_weights(counts, vocabulary_file)
    names = tuple(sorted(fitted))
    weights = np.stack([fitted[n] for n in names], 1).tobytes() if names else b""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if names:
                found, score = language_model(vocabulary_file, names, weights).predict(batch["text"].tolist())
            else:
                found, score = UNKNOWN, 0.0
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "lang_pred": found, "score": score})

    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")
