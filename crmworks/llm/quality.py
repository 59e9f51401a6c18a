"""Text quality, learned from preferences between documents.

A pair of a good and a bad document says that the first has the higher quality.
Under a Bradley-Terry model, the chance of that preference is the logistic
function of the difference of their values, and a document's value is a weighted
sum of statistics of its text. The weights minimise the logistic loss over the
differences of many pairs. The values of the labelled documents then give the
threshold: the quantile below which the share of bad ones lies.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.llm.text import fold, read_documents
from crmworks.sources.tables import read_table

#: Groups of bytes whose share of a text is a statistic. Letters beyond ASCII count as one group.
BYTE_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?",
               b";:'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(9)) + b"\t\x0b\x0c\r" + bytes(range(14, 32)),
               bytes(range(128, 256)))


def _group_matrix():
    import numpy as np

    groups = np.zeros((256, len(BYTE_GROUPS)))
    for i, group in enumerate(BYTE_GROUPS):
        groups[list(group), i] = 1
    return groups


def text_statistics(texts):
    """One row of statistics for each text: shares of byte groups and of repetitions, and the text's size.

    Shares are given as they are and as logarithms, which tell none from few.
    """
    import numpy as np

    groups = _group_matrix()
    rows = np.zeros((len(texts), len(BYTE_GROUPS) + 5))
    sizes = np.zeros(len(texts))
    for i, text in enumerate(texts):
        text = text or b""
        words, lines = text.split(), [line for line in text.split(b"\n") if line]
        n = max(1, len(words))
        sizes[i] = len(text)
        rows[i, :len(BYTE_GROUPS)] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ groups / max(1, len(text))
        rows[i, len(BYTE_GROUPS):] = (
            sum(map(eq, words, words[1:])) / n,  # words that repeat the one before
            sum(map(eq, words, words[2:])) / n,
            1 - len(set(lines)) / max(1, len(lines)),  # lines seen earlier in the text
            (len(words) - len(set(words))) / n / np.log(n + 2),
            n / max(1, len(text)),
        )
    return np.column_stack([rows, np.log(rows + 1e-3), np.log1p(sizes)])


@dataclass
class QualityModel:
    """Weights of the standardised statistics, and the value that parts bad from good."""

    centre: object
    spread: object
    weights: object
    threshold: float

    def values(self, statistics):
        return ((statistics - self.centre) / self.spread).clip(-8, 8) @ self.weights

    def scores(self, texts):
        import numpy as np

        return 1 / (1 + np.exp((self.threshold - self.values(text_statistics(texts))).clip(-500, 500)))


def fit_preferences(statistics, good, pairs: int = 100_000, penalty: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit weights to `pairs` random preferences of a good over a bad document, by Newton's method.

    Without both kinds, all documents get the value 0.
    """
    import numpy as np

    size = statistics.shape[1]
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    model = QualityModel(statistics.mean(axis=0), statistics.std(axis=0) + 1e-6, np.zeros(size), 0.0)
    scaled = ((statistics - model.centre) / model.spread).clip(-8, 8)
    draw = np.random.default_rng(seed)
    gaps = scaled[draw.choice(better, pairs)] - scaled[draw.choice(worse, pairs)]
    for _ in range(25):
        doubt = 1 / (1 + np.exp((gaps @ model.weights).clip(-500, 500)))
        slope = gaps.T @ doubt / pairs - penalty * model.weights
        bend = (gaps * (doubt * (1 - doubt))[:, None]).T @ gaps / pairs + penalty * np.eye(size)
        step = np.linalg.solve(bend, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-4:
            break
    model.threshold = float(np.quantile(scaled @ model.weights, len(worse) / len(good)))
    return model


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, seed: int = 7) -> QualityModel:
    """Learn from the labelled documents, or from `most_documents` of them chosen by a hash of their id.

    `docs` has doc_id and text, `labels` has doc_id and quality (1 good, 0 bad);
    other columns are ignored, as are rows with a NULL among these.
    """
    import numpy as np

    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most_documents))

    def statistics(batches):
        import pyarrow as pa

        for batch in batches:
            rows = text_statistics(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "row"])

    # at most `most_documents` short rows are broadcast; they are the smaller side by that bound
    found = (docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
             .join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
             .mapInArrow(statistics, "quality int, row array<double>").limit(most_documents).toArrow())
    width = text_statistics([b""]).shape[1]
    rows = found.column("row").combine_chunks().flatten().to_numpy().reshape(-1, width)
    return fit_preferences(rows, found.column("quality").to_numpy() == 1)


def quality_scores(docs: DataFrame, model: QualityModel, batch_texts: int = 500) -> DataFrame:
    """Quality of every row of `docs` from its whole text: doc_id, score (0 to 1) and predicted (1 from 0.5 on).

    `docs` has doc_id and text; other columns are ignored. NULL texts count as
    empty and are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.centre, model.spread, model.weights, model.threshold))

    def score(batches):
        import pyarrow as pa

        own = QualityModel(*shared.value)
        for whole in batches:
            for start in range(0, len(whole), batch_texts):
                batch = whole.slice(start, batch_texts)
                scores = own.scores(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype("int32"))],
                                                 ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_documents(spark, base, "doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs, read_table(spark, base, "labels", ["doc_id", "quality"]).where(~held_out))
    return quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
