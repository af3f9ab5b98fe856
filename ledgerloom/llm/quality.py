"""Text quality by attention over passages: multiple-instance learning from document labels.

A text is cut into passages of equal length. Each is encoded by how its kinds of
characters follow each other and by how much its words repeat. A small network with
gated attention weighs the passages and scores their weighted sum. Only documents carry
labels; which passages decide is learned with the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import held_out, per_row, text_or_empty, word_hashes
from ledgerloom.llm.toxicity import labelled_texts
from ledgerloom.session import read_table, ship_package

# Labelled texts of each class read at most.
LABELLED_TEXTS = 1_500
# Bytes in a passage.
PASSAGE = 1_200
KEEP_FROM = 0.3
_HIDDEN = 24
_KINDS = 12


def _kinds() -> np.ndarray:
    """Kind of each byte: letters by case, digits, blanks, line ends and groups of signs."""
    kinds = np.full(256, 11, dtype=np.int64)  # bytes of letters beyond ASCII, mostly
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"()[]-", "|/\\<>=_{}", "#$%&*@^~+"]
    for k, group in enumerate(groups):
        kinds[[ord(x) for x in group]] = k
    kinds[:9] = 10
    return kinds


_KIND = _kinds()


def encode_passages(text: str) -> np.ndarray:
    """One row of features per passage; an empty text is one passage of zeros."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    count = max(1, round(len(raw) / PASSAGE))
    kinds = _KIND[raw]
    width = _KINDS * _KINDS
    out = np.zeros((count, width + 4), dtype=np.float32)
    if len(raw) < 2:
        return out
    passage = np.arange(len(raw) - 1) * count // len(raw)
    follows = np.bincount(passage * width + kinds[:-1] * _KINDS + kinds[1:], minlength=count * width).reshape(count, width)
    out[:, :width] = np.sqrt(follows / follows.sum(1, keepdims=True).clip(1))
    words = word_hashes(text)
    if len(words):
        place = np.arange(len(words)) * count // len(words)
        sizes = np.bincount(place, minlength=count).clip(1)
        pairs = words[:-1] * np.uint64(3) + words[1:]
        first = np.zeros(len(words), dtype=bool)
        first[np.unique(words, return_index=True)[1]] = True
        fresh = np.zeros(len(words), dtype=bool)
        fresh[np.unique(pairs, return_index=True)[1]] = True
        out[:, width] = np.bincount(place, first, count) / sizes
        out[:, width + 1] = np.bincount(place, fresh, count) / sizes
        out[:, width + 2] = np.minimum(len(raw) / count / sizes / 10, 3)
    out[:, width + 3] = min(np.log1p(len(raw)) / 10, 2)
    return out


def _forward(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple:
    """Scores of documents whose passages are the rows of ``x`` from each index in ``first`` on."""
    h = np.tanh((x - m["mean"]) / m["spread"] @ m["code"] + m["shift"])
    v, u = np.tanh(h @ m["view"]), 1 / (1 + np.exp(-h @ m["gate"]))
    e = np.exp(np.clip(v * u @ m["pick"], -20, 20))
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    a = e / np.add.reduceat(e, first)[of]
    z = np.add.reduceat(h * a[:, None], first)
    return h, v, u, a, of, z, 1 / (1 + np.exp(-np.clip(z @ m["out"][:-1] + m["out"][-1], -30, 30)))


def learn(texts: list[str], labels: np.ndarray, weights: np.ndarray | None = None, steps: int = 400, seed: int = 3) -> dict[str, np.ndarray]:
    """Fit encoder, gated attention and output to document labels by Adam on all rows at once.

    ``weights`` give each document's share, so that sampling classes evenly doesn't
    shift the scores.
    """
    if not texts:  # nothing to learn from: every text then gets a score of about a half or more
        texts, labels, weights = [""], np.ones(1), None
    rng = np.random.default_rng(seed)
    bags = [encode_passages(text) for text in texts]
    x, first = np.concatenate(bags), np.cumsum([0] + [len(bag) for bag in bags[:-1]])
    weights = np.ones(len(texts)) if weights is None else weights
    weights = weights / weights.sum()
    m = {"mean": x.mean(0), "spread": x.std(0) + 0.02}
    for name, shape in (("code", (x.shape[1], _HIDDEN)), ("shift", (_HIDDEN,)), ("view", (_HIDDEN, _HIDDEN)), ("gate", (_HIDDEN, _HIDDEN)), ("pick", (_HIDDEN,)), ("out", (_HIDDEN + 1,))):
        m[name] = rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    learned = [k for k in m if k not in ("mean", "spread")]
    moments = {k: (np.zeros_like(m[k]), np.zeros_like(m[k])) for k in learned}
    normal = (x - m["mean"]) / m["spread"]
    for step in range(1, steps + 1):
        h, v, u, a, of, z, p = _forward(m, x, first)
        d = (p - labels) * weights
        dz = d[:, None] * m["out"][:-1]
        da = (h * dz[of]).sum(1)
        ds = a * (da - np.add.reduceat(a * da, first)[of])
        dv, du = ds[:, None] * m["pick"] * u * (1 - v * v), ds[:, None] * m["pick"] * v * u * (1 - u)
        dh = (a[:, None] * dz[of] + dv @ m["view"].T + du @ m["gate"].T) * (1 - h * h)
        slopes = {"code": normal.T @ dh, "shift": dh.sum(0), "view": h.T @ dv, "gate": h.T @ du, "pick": (v * u).T @ ds, "out": np.append(z.T @ d, d.sum())}
        for k in learned:
            slope = slopes[k] + 2e-5 * m[k]
            one, two = moments[k] = 0.9 * moments[k][0] + 0.1 * slope, 0.99 * moments[k][1] + 0.01 * slope ** 2
            m[k] = m[k] - 0.02 * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)
    return m


def quality_scores(df: DataFrame, model: dict[str, np.ndarray], text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) of each whole text; NULL counts as empty.

    An input column of that name is replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # a small network of fixed size

    def rate(value: str) -> tuple:
        return value, float(_forward(shared.value, encode_passages(value), np.array([0]))[-1][0])

    kept = df.drop(score)
    schema = ", ".join([f"`{name}` {kind}" for name, kind in kept.dtypes if name != text] + [f"`{text}` string, `{score}` double"])
    return kept.withColumn(text, text_or_empty(text)).mapInArrow(per_row(rate, [(text, pa.string()), (score, pa.float64())], text), schema)


def fit_from_tables(spark: SparkSession, tables_dir: str) -> dict[str, np.ndarray]:
    """Learn from a bounded sample of each class of the ``labels`` table, none held out."""
    good, bad = (labelled_texts(spark, tables_dir, "quality", value, LABELLED_TEXTS) for value in (1, 0))
    shares = dict(read_table(spark, tables_dir, "labels").where(~held_out()).groupBy("quality").count().collect())
    weights = np.array([shares.get(1, 0) / max(1, len(good))] * len(good) + [shares.get(0, 0) / max(1, len(bad))] * len(bad))
    return learn(good + bad, np.array([1.0] * len(good) + [0.0] * len(bad)), weights)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every whole document for quality, with a network fitted on a bounded labelled sample."""
    scored = quality_scores(read_table(spark, tables_dir, "documents").select("doc_id", "text"), fit_from_tables(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= KEEP_FROM, 1).otherwise(0).alias("predicted"))
