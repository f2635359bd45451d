"""Document quality scores from text statistics: a kernel ridge classifier with calibrated output.

Each text is summed up by a few statistics of its characters, words and lines. Random Fourier
features turn them into a vector whose inner products approximate a Gaussian kernel, so a linear
fit can follow curved class borders. The normal equations of the ridge fit are sums over rows:
every partition adds up its own, and only those fixed-size sums travel. Isotonic regression over
binned scores then turns the fitted values into probabilities.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jevons.llm.rows import map_rows, saved, slices

COMPONENTS = 200  # random Fourier features
KERNEL_WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1.0
BINS = 500  # of fitted values, for calibration
KEEP_AT = 0.7  # lowest score of a document that counts as good

LOWER, UPPER, DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("az", "AZ", "09"))
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~"
SENTENCE_MARKS = b".,;:!?"
STATISTICS = 13


def text_statistics(text: str) -> list[float]:
    """Length, character classes, word shape and repetition of a text; an empty one gives zeros."""
    if not text.strip():
        return [0.0] * STATISTICS
    raw = text.encode()
    n, words, lines = len(raw), raw.split(), [x for x in raw.split(b"\n") if x]
    share = lambda chars: (n - len(raw.translate(None, chars))) / n
    distinct = len(set(words))
    return [
        math.log1p(n), math.log1p(len(words)), n / len(words), share(UPPER), share(DIGITS), share(SYMBOLS),
        share(SENTENCE_MARKS), share(b"!"), share(LOWER), distinct / len(words),
        math.log1p(distinct) / math.log1p(len(words)), len(set(lines)) / len(lines), math.log1p(n / len(lines)),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) per row; only the text is looked at."""
    def stats(rows):
        for doc_id, text in rows:
            yield doc_id, text_statistics(text or "")

    return map_rows(docs.select("doc_id", "text"), stats, "doc_id BIGINT, statistics ARRAY<DOUBLE>")


def _partition_sums(rows: DataFrame, sums) -> np.ndarray | None:
    """Add up ``sums(statistics, label)``, a flat array, over all rows: per partition, then in a few tasks."""
    def first(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(0).flatten()).reshape(batch.num_rows, STATISTICS)
                part = sums(x, np.array(batch.column(1), dtype=float))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def again(batches):
        parts = [np.frombuffer(b) for batch in batches for b in batch.column(0).to_pylist()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], ["sums"])

    parts = rows.select("statistics", "label").mapInArrow(first, "sums BINARY").repartition(8).mapInArrow(again, "sums BINARY")
    found = [np.frombuffer(r["sums"]) for r in parts.collect()]  # at most 8 rows of fixed size
    return np.sum(found, axis=0) if found else None


def monotone_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest non-decreasing sequence, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, k = blocks.pop()
            u, q, m = blocks[-1]
            blocks[-1] = [(v * w + u * q) / (w + q), w + q, m + k]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


class QualityModel:
    """Scores statistics; without any training row every score is 0.5."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(STATISTICS, COMPONENTS)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, COMPONENTS)
        self.mean = self.scale = self.weights = self.levels = self.chances = None

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6) @ self.directions + self.phases
        return np.column_stack([np.ones(len(x)), np.cos(z)])

    def fitted(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), 0.5)
        return np.interp(self.fitted(x), self.levels, self.chances)

    def fit(self, rows: DataFrame) -> QualityModel:
        """Three passes over (statistics, label): moments, normal equations, calibration."""
        moments = _partition_sums(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
        if moments is None:
            return self
        n, first, second = moments[0], moments[1:STATISTICS + 1], moments[STATISTICS + 1:]
        self.mean = first / n
        self.scale = np.sqrt(np.maximum(second / n - self.mean ** 2, 1e-9))

        def equations(x, y):
            z = self.features(x)
            return np.concatenate([(z.T @ z).ravel(), z.T @ y])

        size = COMPONENTS + 1
        sums = _partition_sums(rows, equations)
        penalty = np.diag([0.0] + [RIDGE] * COMPONENTS)
        self.weights = np.linalg.solve(sums[:-size].reshape(size, size) + penalty, sums[-size:])

        def binned(x, y):
            at = np.minimum((self.fitted(x) * BINS).astype(int), BINS - 1)
            return np.concatenate([np.bincount(at, minlength=BINS), np.bincount(at, y, minlength=BINS)])

        count, good = np.split(_partition_sums(rows, binned), 2)
        seen = count > 0
        self.levels = (np.flatnonzero(seen) + 0.5) / BINS
        self.chances = monotone_fit(good[seen] / count[seen], count[seen])
        return self


def _fitted_model(stats: DataFrame, labels: DataFrame, training_rows=None) -> QualityModel:
    marked = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    if training_rows is not None:
        marked = marked.where(training_rows)
    return QualityModel().fit(saved(stats.join(marked, "doc_id").select("statistics", "label"), "training"))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows=None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from 0 (poor) to 1 (good).

    ``labels`` has doc_id and quality (1 good, 0 poor); rows without either, and those for which the
    column ``training_rows`` is false, are not learnt from. Null texts count as empty and are scored
    like any other; repeated rows are scored each. Neither ids nor other columns enter a score.
    """
    stats = saved(document_statistics(docs), "statistics")
    model = _fitted_model(stats, labels, training_rows)

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(1).flatten()).reshape(batch.num_rows, STATISTICS)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id BIGINT, score DOUBLE")


def keep_good(docs: DataFrame, labels: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``keep_at``, with all their columns.

    Every row is judged by its own text, whether or not it has a doc_id.
    """
    model = _fitted_model(document_statistics(docs), labels)
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            for part in slices(batch):
                x = np.array([text_statistics(text or "") for text in part.column(at).to_pylist()])
                yield part.filter(pa.array(model.score(x) >= keep_at))

    return docs.mapInArrow(keep, docs.schema)
