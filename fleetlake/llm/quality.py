"""A document quality classifier: ordinal regression on graded ratings.

Every text becomes a set of hashed features (its words, its runs of symbols,
and a few coarse proportions). One weight vector, shared by all grades, gives
a score, and ordered thresholds cut the score into grades, so
``P(grade > k) = sigmoid(score - threshold[k])``. Expected grade and tail
probability then rank or select documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = bytes(c for c in range(256) if c >= 128 or chr(c).isalpha())
_CAPITALS = bytes(range(65, 91))
_ONLY_WORDS = bytes(c if c in _LETTERS else 32 for c in range(256))
_NOT_SYMBOLS = _LETTERS + b"0123456789"
_NOT_CAPITALS = bytes(c for c in range(256) if c not in _CAPITALS)


def text_features(text: str, bits: int) -> np.ndarray:
    """Distinct hashed features of a text, as positions in a weight vector of 2**bits."""
    data = text.encode()
    words = data.lower().translate(_ONLY_WORDS).split()
    symbols = data.translate(None, _NOT_SYMBOLS).split()
    names = set(words)
    count, distinct = len(words) or 1, len(names)
    names.update(b"symbols " + s[:3] for s in set(symbols))
    for name, part, whole in (
        (b"repeated", len(words) - distinct, count),
        (b"symbols", len(symbols), count),
        (b"capitals", len(data.translate(None, _NOT_CAPITALS)), len(data) or 1),
    ):
        names.add(b"share %s %d" % (name, 10 * part // whole))
    names.add(b"length %d" % len(words).bit_length())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
    return np.unique(hashes & np.uint64((1 << bits) - 1)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    """Weights shared by all grades and one rising threshold between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @property
    def bits(self) -> int:
        return len(self.weights).bit_length() - 1

    def above(self, text: str) -> np.ndarray:
        """P(grade > k) for every grade k but the last."""
        return _sigmoid(self.weights[text_features(text, self.bits)].sum() - self.thresholds)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, bits: int, steps: int = 300, rate: float = 0.3, sparsity: float = 0.03, balance: float = 0.5) -> GradeModel:
    """Fit weights and thresholds by proximal gradient steps on the whole sample.

    ``sparsity`` times the root of the sample's size is the L1 penalty that
    sets the weights of uninformative words to zero. ``balance`` gives each grade a total weight in the loss
    between its number of rows (0) and the same for all (1).
    """
    levels = int(grades.max(initial=0)) if len(grades) else 0
    if not levels:
        return GradeModel(np.zeros(1 << bits, np.float32), np.full(1, -40.0))
    often = np.bincount(np.concatenate(features), minlength=1 << bits) >= 3  # rarer ones would get no weight
    features = [f[often[f]] for f in features]
    sizes = np.array([len(f) for f in features])
    used, column = np.unique(np.concatenate(features), return_inverse=True)
    row = np.repeat(np.arange(len(features)), sizes)
    share = np.bincount(grades, minlength=levels + 1)
    importance = ((len(grades) / np.maximum(share, 1) / (share > 0).sum()) ** balance)[grades]
    targets = grades[:, None] > np.arange(levels)
    weights, thresholds = np.zeros(len(used)), np.linspace(-1, 1, levels)
    slope, slope_t = np.full(len(used), 1e-6), np.full(levels, 1e-6)
    for step in range(steps):
        score = np.bincount(row, weights[column], len(features))
        error = (_sigmoid(score[:, None] - thresholds) - targets) * importance[:, None]
        gradient = np.bincount(column, error.sum(1)[row], len(used))
        slope += gradient**2
        pace = rate / np.sqrt(slope)
        weights -= pace * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity * len(grades) ** 0.5, 0)
        gradient_t = -error.sum(0)
        slope_t += gradient_t**2
        thresholds = np.maximum.accumulate(thresholds - rate * gradient_t / np.sqrt(slope_t))
    full = np.zeros(1 << bits, np.float32)
    full[used] = weights
    return GradeModel(full, thresholds)


def train_grades(
    documents: DataFrame,
    ratings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
    most_rows: int = 20_000,
    bits: int = 18,
) -> GradeModel:
    """Fit a model on rated documents, of which at most ``most_rows`` are used.

    ``ratings`` holds whole grades from 0 (worst) up. The sample is taken by a
    hash of the id, so it is the same in every run; null ids and null grades
    are left out. Only the sample's hashed features reach the driver. Without
    any rating above 0 the model accepts every document.
    """
    rated = ratings.select(F.col(id_column).alias("rated_id"), F.col(grade_column).cast("int").alias("grade")).where("rated_id IS NOT NULL AND grade >= 0")
    sample = rated.orderBy(F.xxhash64("rated_id"), "rated_id", "grade").limit(most_rows)

    @F.udf("binary", useArrow=True)
    def features(text: str) -> bytes:
        return text_features(text, bits).tobytes()

    rows = (
        documents.select(F.col(id_column).alias("document_id"), F.coalesce(F.col(text_column), F.lit("")).alias("document_text"))
        .join(F.broadcast(sample), F.col("document_id") == F.col("rated_id"))
        .select("grade", features("document_text").alias("features"), "rated_id")
        .orderBy("rated_id", "grade", "features")
        .limit(2 * most_rows)  # ids may be repeated
        .collect()
    )
    return fit_grades([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.grade for r in rows], int), bits)


def grade_scores(model: GradeModel, text_column: str = "text", least_grade: int | None = None) -> Column:
    """A struct of each text's ``expected`` grade and ``tail`` = P(grade >= ``least_grade``), by default of the best grade.

    A null text is scored like an empty one.
    """
    level = (len(model.thresholds) if least_grade is None else least_grade) - 1

    @F.udf("struct<expected:double,tail:double>", useArrow=True)
    def score(text: str) -> tuple[float, float]:
        above = model.above(text)
        return float(above.sum()), float(above[level])

    return score(F.coalesce(F.col(text_column), F.lit("")))


def with_grades(documents: DataFrame, model: GradeModel, text_column: str = "text", least_grade: int | None = None) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the two scores of ``grade_scores``, to every row.

    Columns of these two names that ``documents`` already has are replaced.
    """
    return (
        documents.withColumn("tail_probability", grade_scores(model, text_column, least_grade))
        .withColumn("expected_grade", F.col("tail_probability.expected"))
        .withColumn("tail_probability", F.col("tail_probability.tail"))
    )
