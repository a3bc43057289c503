"""Quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class (good, bad) is a normal distribution over transformed statistics of the whole
text.  Its mean and covariance come from sums that Spark adds up over all labelled texts; the
covariance is shrunk towards its diagonal and towards the covariance of both classes together,
and factored once (Cholesky).  A text's score is the logistic of the difference of the two
log densities, whose Mahalanobis distances are triangular solves with the stored factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.llm.words import distinct, word_hashes
from segwise.session import ship_package

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"])
_SIGN = ~(_LETTER | _DIGIT | _SPACE | _STOP)
_CLASSES = np.stack([_LETTER, _UPPER, _DIGIT, _STOP, _SIGN]).astype(np.float64)
STATISTICS = ("letters", "capitals", "digits", "punctuation", "signs", "word length", "distinct words", "repeated neighbours")
#: Plain prose that every text is taken to start with, so that a few words are no extreme case:
#: its letters, capitals, digits, punctuation and signs, and its words, distinct and repeated in place.
PROSE_BYTES, PROSE_WORDS = np.array([58.0, 2.0, 0.3, 1.7, 0.3]), (12.0, 11.0, 0.1)


def document_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of transformed statistics per text; shares become logits, counts logarithms.

    Empty and very short texts have values close to those of plain prose.
    """
    rows = np.empty((len(texts), len(STATISTICS)))
    logit = lambda part, whole: np.log((part + 0.1) / (max(whole - part, 0.0) + 0.1))
    for i, (text, words) in enumerate(zip(texts, word_hashes(texts))):
        counts = np.bincount(np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
        letters, capitals, digits, stops, signs = _CLASSES @ counts + PROSE_BYTES
        size, n = letters + digits + stops + signs, len(words) + PROSE_WORDS[0]
        rows[i] = (
            logit(letters, size),
            logit(capitals, letters),
            logit(digits, size),
            logit(stops, size),
            logit(signs, size),
            np.log(size / n),
            logit(len(distinct(words)) + PROSE_WORDS[1], n),
            logit(np.count_nonzero(words[1:] == words[:-1]) + PROSE_WORDS[2], n),
        )
    return rows


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log normalisers of the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [o - 0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiteners, self.offsets)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -500, 500)))


def statistics(text: Column) -> Column:
    """The transformed statistics of a text column as ``array<double>``: all that training and scoring need of a text."""

    @F.pandas_udf("array<double>")
    def measure(texts):
        import pandas as pd

        return pd.Series(list(document_statistics([t if isinstance(t, str) else None for t in texts])))

    return measure(text.cast("string"))


def class_sums(labelled: DataFrame, statistics: str, label: str) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per class: count, sum and sum of outer products of the ``statistics`` arrays over all rows.

    One aggregation of two groups; labels other than 0 and 1 are left out.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col(statistics)[i] for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    rows = labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("class"))
    found = {c: (0.0, np.zeros(d), np.zeros((d, d))) for c in (0, 1)}
    for c, n, *values in rows.agg(F.count("*"), *sums).collect():
        products = np.zeros((d, d))
        for (i, j), v in zip(pairs, values[d:]):
            products[i, j] = products[j, i] = v
        found[c] = float(n), np.array(values[:d]), products
    return found


def fit_discriminant(sums: dict[int, tuple[float, np.ndarray, np.ndarray]], diagonal: float = 0.1, pooled: float = 0.1) -> Discriminant:
    """Fit from class sums.  ``diagonal`` and ``pooled`` are the shares of shrinkage targets.

    A class without rows takes the other's mean and covariance, so it only shifts the prior.
    """
    d = len(STATISTICS)
    count = np.array([sums[c][0] for c in (0, 1)])
    n = max(count.sum(), 1.0)
    mean_all = sum(sums[c][1] for c in (0, 1)) / n
    means = np.stack([sums[c][1] / count[c] if count[c] else mean_all for c in (0, 1)])
    scatter = [sums[c][2] - count[c] * np.outer(means[c], means[c]) for c in (0, 1)]
    both = sum(scatter) / n + 1e-3 * np.eye(d)
    whiteners, offsets = [], []
    for c in (0, 1):
        own = scatter[c] / count[c] if count[c] else both
        own = (1 - pooled) * own + pooled * both
        own = (1 - diagonal) * own + diagonal * np.diag(np.diag(own)) + 1e-3 * np.eye(d)
        factor = np.linalg.cholesky(own)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((count[c] + 1) / (n + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(whiteners), np.array(offsets))


def score_statistics(statistics: Column, model: Discriminant) -> Column:
    """The score (0 to 1) that the model gives to each array of statistics."""

    @F.pandas_udf("double")
    def score(rows):
        import pandas as pd

        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype="float64")

    return score(statistics)


def score_quality(docs: DataFrame, model: Discriminant, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1) from the whole text; null counts as empty.

    An input column called ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("score", score_statistics(statistics(F.col(text)), model))
