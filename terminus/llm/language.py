"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
hashed character trigrams tells the languages that have the bit from those that
lack it, and a text gets the language whose codeword fits the classifiers'
margins best: each bit's logistic loss counts by how well the bit separates the
languages, so one wrong bit is outvoted by the others. When the runner-up fits
almost as well, the text is flagged as ambiguous.

Training is one pass that counts trigrams by language over all labelled texts;
only those counts, languages times buckets, reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.5
# Margins are scaled so that a typical text of the least clear language has this one.
TYPICAL_MARGIN = 3.0


def trigram_counts(text: str) -> np.ndarray:
    """Counts of a text's character trigrams by bucket; characters below 'A' count as spaces."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    chars = np.concatenate(([32], np.where(chars < 65, 32, chars), [32])).astype(np.uint32)
    grams = (chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1] * np.uint32(0x85EBCA77)) + chars[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.bincount(grams >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)


def codewords(classes: int) -> np.ndarray:
    """One row of -1 and 1 for each class.

    Up to six classes get every way of parting them in two, which makes any two
    rows differ in over half of the bits. More classes get random bits, the
    best of a fixed series of draws by the distance of the closest rows.
    """
    if classes <= 6:
        columns = [(1, *bits) for bits in itertools.product((1, -1), repeat=classes - 1) if -1 in bits]
        return np.array(columns or [(1,)]).T
    bits = 10 * int(np.ceil(np.log2(classes)))
    random = np.random.default_rng(0)
    draws = [random.choice((-1, 1), (classes, bits)) for _ in range(50)]
    return max(draws, key=lambda code: bits - (code @ code.T - np.eye(classes) * 3 * bits).max())


@dataclass(frozen=True)
class LanguageModel:
    """Classifier weights (buckets by bits), bit weights and codewords of the learned languages."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """Loss of every language for one text's trigram counts."""
        margins = counts @ self.weights / max(counts.sum(), 1)
        return np.logaddexp(0, -self.code * margins) @ self.bit_weights


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a text and a language.

    Languages weigh the same however many texts they have. Labels are taken to
    be a closed set of languages. Without any labelled row every prediction is
    ``und``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch.lang, batch.text):
                sums[language] = sums.get(language, 0) + trigram_counts(value)
        for language, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": language, "bucket": used, "n": total[used]})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    found = (rows.mapInPandas(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found.lang.unique())
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    counts[[languages.index(x) for x in found.lang], found.bucket.astype(int)] += found.n
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 1))
    with_bit, without = np.maximum(code, 0), np.maximum(-code, 0)
    share = lambda side: (shares.T @ side) / np.maximum(side.sum(axis=0), 1)
    uniform = 1 / BUCKETS
    weights = np.log((share(with_bit) + uniform * 1e-3) / (share(without) + uniform * 1e-3))
    typical = (shares @ weights * code).min(axis=0) if languages else np.ones(1)
    typical = np.maximum(typical, 1e-3)
    return LanguageModel(languages, code, weights / typical * TYPICAL_MARGIN, typical / typical.sum())


def identify(text: Column, model: LanguageModel, ambiguous_below: float = 0.1) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a whole text.

    The score compares the best language's loss with the runner-up's: near 1
    when only one language fits, near 0 when two fit alike. A null text and a
    text without a letter are ``und`` with score 0.
    """
    def predict(value: str | None) -> tuple[str, float, bool]:
        if value is None or not model.languages or not any(map(str.isalpha, value)):
            return UNKNOWN, 0.0, False
        losses = model.losses(trigram_counts(value))
        order = np.argsort(losses, kind="stable")
        score = 1.0 if len(order) == 1 else float(1 - losses[order[0]] / losses[order[1]])
        return model.languages[order[0]], score, score < ambiguous_below

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(x) for x in texts], columns=["lang", "score", "ambiguous"])

    return predicted(text)
