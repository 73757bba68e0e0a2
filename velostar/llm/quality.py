"""Rejecting anomalous documents by an isolation forest over rule statistics.

Each document is described by the statistics that quality rules look at (symbols, capitals,
punctuation, repeated lines and phrases, word length), each measured by how far it lies outside the
range usual among documents labelled good. Random trees split these values at random; documents that
few splits suffice to isolate are anomalous. Labelled documents also say how anomalous a document
may be: the limit is the one that best separates good from bad labels while at most a small share of
the good ones falls beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.common import cut, table, unit_hash, with_python_columns

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: The forest is fitted on at most this many labelled documents, drawn evenly.
FIT_ROWS = 20_000
#: At most this share of the documents labelled good may be rejected by the forest.
GOOD_LOSS = 0.003
#: Share of the good documents on either side of a statistic's usual range.
TAIL = 0.001

_WHITE = b" \t\n\r\x0b\x0c"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _count(data: bytes, of: bytes) -> int:
    return len(data) - len(data.translate(None, of))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = h[:-2] * _MIX[0] ^ (h[1:-1] * _MIX[1] + (h[2:] * _MIX[2] >> np.uint64(7)) + (h[2:] << np.uint64(9)))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= twice
    return int(covered.sum())


def _capitals(text: str) -> int:
    lower = text.lower()
    if len(lower) != len(text):  # a few letters have lower-case forms of several characters
        return sum(map(str.isupper, text))
    return int(np.count_nonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") != np.frombuffer(lower.encode("utf-32-le"), "<u4")))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, list[float]]:
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    word_chars = len(text) - _count(data, _WHITE)
    symbols = _count(data, SYMBOLS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    capitals = _capitals(text)
    features = [
        symbols / max(n, 1),
        _count(data, b"!?.,;:") / max(n, 1),
        capitals / max(word_chars, 1),
        duplicates / max(len(lines), 1),
        repeats / max(n, 1),
        word_chars / max(n, 1),
    ]
    return n, word_chars, symbols, duplicates, repeats, features


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the rule statistics of each whole text; a NULL text has no words."""

    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, list]:
            rows = [text_statistics(t.as_py()) for t in batch.column(batch.schema.get_field_index(text_col))]
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "features"]
            return dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}

        return columns

    return with_python_columns(docs, STATISTICS, prepare)


def _usual_depth(n: np.ndarray | int) -> np.ndarray:
    """The mean path length of an unsuccessful search among n values, by which depths are measured."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, np.where(n > 1, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as arrays in heap order: node i splits `feature[i]` at `value[i]` into 2i+1 and 2i+2."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray
    usual: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 200, sample: int = 64, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        shape = (trees, 2 ** (depth + 1) - 1)
        feature, value, length = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for tree in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])]
            while todo:
                node, level, part = todo.pop()
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                open_features = np.flatnonzero(high > low)
                if level == depth or not len(open_features):
                    length[tree, node] = level + _usual_depth(len(part))
                    continue
                f = rng.choice(open_features)
                v = rng.uniform(low[f], high[f])
                feature[tree, node], value[tree, node] = f, v
                todo += [(2 * node + 1, level + 1, part[part[:, f] <= v]), (2 * node + 2, level + 1, part[part[:, f] > v])]
        return cls(feature, value, length, float(_usual_depth(sample)) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1: higher for rows that fewer splits isolate."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(rows), dtype=np.int64)
            while True:
                f = feature[node]
                inner = f >= 0
                if not inner.any():
                    break
                node = np.where(inner, 2 * node + 1 + (rows[every, f] > value[node]), node)
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


@dataclass
class QualityModel:
    """`usual` has the lowest, middle and highest usual value of each statistic."""

    usual: np.ndarray | None = None
    forest: IsolationForest | None = None
    limit: float = 1.0

    def excess(self, features: np.ndarray) -> np.ndarray:
        """How far each value lies outside its usual range, in widths of that range and on a log scale."""
        low, middle, high = self.usual
        above = np.maximum(0, features - high) / (high - middle + 0.01)
        below = np.maximum(0, low - features) / (middle - low + 0.01)
        return np.log1p(above + below)

    def anomalies(self, features: np.ndarray) -> np.ndarray:
        return self.forest.score(self.excess(features)) if self.forest and len(features) else np.zeros(len(features))


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
    fit_rows: int = FIT_ROWS, good_loss: float = GOOD_LOSS,
) -> QualityModel:
    """A forest fitted on at most `fit_rows` labelled documents; usual ranges and limit come from all labelled ones.

    `statistics` is the result of `with_statistics`; in `labels`, 1 is good and 0 is bad, other rows
    are ignored, as are documents that fail the base rules. Without documents of both labels
    nothing is anomalous.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("__good"))
    labelled = statistics.filter(~base_failed()).select(id_col, "features").join(known, id_col)
    good = labelled.filter("__good = 1")
    width = len(text_statistics("")[-1])
    spread = [F.percentile_approx(F.col("features")[i], [TAIL, 0.5, 1 - TAIL], 100_000) for i in range(width)]
    ranges = good.agg(*[c.alias(f"s{i}") for i, c in enumerate(spread)]).first()
    if ranges[0] is None:
        return QualityModel()
    drawn = labelled.orderBy(unit_hash(id_col), id_col).limit(fit_rows).select("features").collect()
    model = QualityModel(np.array(ranges, dtype=float).T)
    model.forest = IsolationForest.fit(model.excess(np.array([r.features for r in drawn])))
    counts = (
        with_anomaly(labelled, model)
        .groupBy(F.round("anomaly", 3).alias("anomaly"))
        .agg(F.sum("__good").alias("good"), F.sum(1 - F.col("__good")).alias("bad"))
        .orderBy(F.desc("anomaly"))
        .collect()
    )  # at most 1001 rows
    good_beyond, bad_beyond = (np.cumsum([r[k] for r in counts]) for k in ("good", "bad"))
    if bad_beyond[-1]:
        gain = bad_beyond / bad_beyond[-1] - good_beyond / good_beyond[-1]
        gain[good_beyond > good_loss * good_beyond[-1]] = 0
        best = int(np.argmax(gain))
        if gain[best] > 0:
            model.limit = float(counts[best].anomaly) - 0.0005
    return model


def with_anomaly(statistics: DataFrame, model: QualityModel) -> DataFrame:
    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            values = batch.column(batch.schema.get_field_index("features")).flatten().to_numpy()
            return {"anomaly": model.anomalies(values.reshape(batch.num_rows, -1))}

        return columns

    return with_python_columns(statistics, "anomaly double", prepare)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document's id with its statistics, `anomaly`, `base_failed` and `kept`.

    Documents with fewer than 50 words, or of which more than half the words lie in repeated
    phrases, fail outright; of the others, the forest's limit decides. NULL and empty texts have no
    words and fail. Repeated documents are judged alike; ids may repeat or be NULL.
    """
    statistics = cut(with_statistics(docs.select(id_col, text_col), text_col).drop(text_col))
    model = fit_quality_model(statistics, labels, id_col)
    judged = with_anomaly(statistics, model).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < model.limit))


def keep_good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents that `judge_documents` keeps, with their columns unchanged."""
    statistics = cut(with_statistics(docs.select(id_col, text_col), text_col).drop(text_col))
    model = fit_quality_model(statistics, labels, id_col)

    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            rows = [text_statistics(t.as_py()) for t in batch.column(batch.schema.get_field_index(text_col))]
            n, repeats = np.array([r[0] for r in rows]), np.array([r[4] for r in rows])
            fine = (n >= MIN_WORDS) & (100 * repeats <= 50 * n)
            return {"fine": fine & (model.anomalies(np.array([r[5] for r in rows])) < model.limit)}

        return columns

    return with_python_columns(docs, "fine boolean", prepare, keep="fine")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its rule statistics and whether it is kept for training."""
    judged = judge_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )
