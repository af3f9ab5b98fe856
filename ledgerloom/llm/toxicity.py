"""Toxicity by a subsequence string kernel and a support vector machine on Nyström landmarks.

The kernel of two strings counts the three-letter subsequences they share. Each is
weighted by ``DECAY`` for every position it spans, so "i.d-iot" still resembles "idiot".
The machine learns on short stretches of labelled sentences, one from each word on. Its
features are the kernel values against a few landmark strings (Nyström's method). A
linear decision on such features is a weighted sum over subsequences, so the learned
machine folds into one table of weights per subsequence, and scoring a text costs a few
table lookups per character, however many landmarks there are.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import held_out, per_row, text_or_empty
from ledgerloom.session import read_table, ship_package

# Labelled texts of each class read at most, and characters of each.
LABELLED_TEXTS = 1_000
LANDMARKS = 160
DECAY = 0.7
# An insult's opening is so many times as frequent in toxic texts as in clean ones.
TIMES_AS_FREQUENT = 10
# Characters that a subsequence and a scored stretch span at most.
SPAN = 6
STRETCH = 10
_LETTERS = 32
_GAPS = [(a, b) for a in range(1, SPAN) for b in range(a + 1, SPAN)]
_LOOKALIKE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _codes() -> np.ndarray:
    """Letter number of each character below U+0250: accents and look-alike digits fold, the rest is 0."""
    table = np.zeros(0x250, dtype=np.int64)
    for k in range(0x250):
        base = unicodedata.normalize("NFKD", _LOOKALIKE.get(chr(k), chr(k))).lower()[:1]
        table[k] = ord(base) - 96 if "a" <= base <= "z" else 27 if chr(k).isalpha() else 0
    return table


_CODES = _codes()


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers of a text, padded by a stretch, and the positions where words start."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(points < 0x250, _CODES[np.minimum(points, 0x24F)], np.where(points < 0x2000, 28, 29))
    solid = points > 32
    starts = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    return np.concatenate((codes, np.zeros(STRETCH + SPAN, dtype=np.int64))), starts


def subsequence_sums(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each position, the summed weight of the subsequences that start there."""
    n = len(codes) - SPAN
    total = np.zeros(n, dtype=np.float32)
    first = codes[:n] << 10
    for a, b in _GAPS:
        total += weights[first + (codes[a:n + a] << 5) + codes[b:n + b]] * np.float32(DECAY ** (b + 1))
    return total


def decisions(text: str, weights: np.ndarray) -> np.ndarray:
    """The machine's decision value for the stretch that starts at each word."""
    codes, starts = letters(text)
    if not len(starts):
        return np.zeros(0)
    summed = np.concatenate(([0.0], np.cumsum(subsequence_sums(codes, weights), dtype=np.float64)))
    return summed[np.minimum(starts + STRETCH, len(summed) - 1)] - summed[starts]


def _profile(stretch: str) -> np.ndarray:
    """The stretch's subsequence weights: its image in the kernel's feature space."""
    codes, _ = letters(stretch)
    places = np.concatenate([(codes[:STRETCH] << 10) + (codes[a:STRETCH + a] << 5) + codes[b:STRETCH + b] for a, b in _GAPS])
    decay = np.repeat([DECAY ** (b + 1) for _, b in _GAPS], STRETCH)
    image = np.bincount(places, decay, _LETTERS ** 3).astype(np.float32)
    image.reshape(32, 32, 32)[0] = 0  # a subsequence has three letters
    image.reshape(32, 32, 32)[:, 0] = 0
    image.reshape(32, 32, 32)[:, :, 0] = 0
    return image


def _support_vector_machine(features: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Primal squared-hinge machine by Newton steps; the last weight is the offset."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        active = signs * (x @ weights) < 1
        c, part = cost[active], x[active]
        step = np.linalg.solve(np.eye(x.shape[1]) + (part * c[:, None]).T @ part, (part * c[:, None]).T @ signs[active])
        if np.allclose(step, weights, atol=1e-6):
            break
        weights = step
    return weights


def _stretches(text: str) -> set[str]:
    """The stretch that starts at each word of a text."""
    words = text.lower().split()
    joined, at, out = " ".join(words), 0, set()
    for word in words:
        out.add(joined[at:at + STRETCH])
        at += len(word) + 1
    return out


def _disguised(stretch: str, rng: np.random.Generator) -> str:
    """The first word of a stretch with a sign put into it, at one place or between all letters."""
    word, _, rest = stretch.partition(" ")
    sign = rng.choice(list(".-*_ "))
    at = int(rng.integers(1, max(2, len(word))))
    return (sign.join(word) if rng.random() < 0.3 else word[:at] + sign + word[at:] + " " + rest)[:STRETCH]


def learn(toxic: list[str], clean: list[str], seed: int = 7) -> tuple[np.ndarray, float, float]:
    """Subsequence weights, and scale and offset that turn a text's highest decision into log odds.

    A toxic text's label doesn't say which stretch is the insult. A stretch counts as one
    if its word opening, or its whole short word, recurs in toxic texts and is rare in
    clean ones: some of those quote an insult or have a wrong label.
    """
    rng = np.random.default_rng(seed)
    stretches = {label: [_stretches(text) for text in texts] for label, texts in ((1, toxic), (0, clean))}

    def openings(found: list[set[str]]) -> Counter:
        return Counter(x for one in found for x in {s.split(" ")[0][:k] for s in one for k in (4, 5, 6, STRETCH)} if len(x) >= 2)

    def is_insult(stretch: str) -> bool:
        return any(stretch.split(" ")[0][:k] in marked for k in (4, 5, 6, STRETCH))

    bad, good = openings(stretches[1]), openings(stretches[0])
    least = max(8, len(toxic) // 60)  # by chance alone, 8 of 8 would happen once in 256 times
    marked = {x for x, n in bad.items() if n >= least and n * len(clean) > TIMES_AS_FREQUENT * good[x] * len(toxic)}
    insults = sorted({s for one in stretches[1] for s in one if is_insult(s)})
    common = sorted({s for one in stretches[0] for s in one if not is_insult(s)})
    if not insults or not common:
        return np.zeros(_LETTERS ** 3, dtype=np.float32), 0.0, float(np.log((len(toxic) + 0.5) / (len(clean) + 0.5)))
    pick = lambda items, n: [items[k] for k in rng.choice(len(items), min(n, len(items)), replace=False)]
    positives, negatives = pick(insults, 2000), pick(common, 4000)
    positives += [_disguised(stretch, rng) for stretch in pick(insults, 1000)]
    weights = np.zeros(_LETTERS ** 3, dtype=np.float32)
    for _ in range(3):
        marks = np.array([_profile(s) for s in pick(positives, LANDMARKS // 2) + pick(negatives[-2000:], LANDMARKS // 2)])
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        solid = values > 1e-6 * values[-1]
        whiten = vectors[:, solid] / np.sqrt(values[solid])
        rows = positives + negatives
        kernel = np.concatenate([np.array([_profile(s) for s in rows[k:k + 500]]) @ marks.T for k in range(0, len(rows), 500)])
        signs = np.array([1.0] * len(positives) + [-1.0] * len(negatives))
        cost = np.where(signs > 0, 20.0 / len(positives), 20.0 / len(negatives)) * 50
        solved = _support_vector_machine(kernel @ whiten, signs, cost)
        weights = ((whiten @ solved[:-1]) @ marks).astype(np.float32)
        # The clean stretches nearest to the insults teach the next turn.
        sums = [(decisions(text, weights), text) for text in clean]
        hard = set()
        for found, text in sums:
            joined, starts = " ".join(text.lower().split()), np.flatnonzero(found > np.quantile(found, 0.99)) if len(found) else []
            words, at = joined.split(" "), np.cumsum([0] + [len(w) + 1 for w in joined.split(" ")])
            hard.update(joined[at[k]:at[k] + STRETCH] for k in starts if k < len(words))
        negatives += pick(sorted(s for s in hard if not is_insult(s)), 2000)
    highest = np.array([decisions(text, weights).max(initial=0.0) for text in toxic + clean])
    labels = np.array([1.0] * len(toxic) + [0.0] * len(clean))
    middle, spread = highest.mean(), highest.std() + 1e-9
    x, fit = np.column_stack(((highest - middle) / spread, np.ones(len(highest)))), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        fit += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * fit)
    return weights, float(fit[0] / spread), float(fit[1] - fit[0] * middle / spread)


def toxicity_scores(df: DataFrame, model: tuple[np.ndarray, float, float], text: str = "text") -> DataFrame:
    """Replace the text by ``score`` (0 to 1): the odds that its most suspicious stretch is an insult.

    NULL counts as empty; an empty text scores as one without a suspicious stretch. An
    input column named ``score`` is replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)  # a table of fixed size
    kept = df.drop(*({"score"} - {text})).withColumn(text, text_or_empty(text))

    def score(value: str) -> tuple:
        weights, scale, offset = shared.value
        odds = scale * float(decisions(value, weights).max(initial=0.0)) + offset
        return (1 / (1 + float(np.exp(-np.clip(odds, -50, 50)))),)

    schema = ", ".join([f"`{name}` {kind}" for name, kind in kept.dtypes if name != text] + ["score double"])
    return kept.mapInArrow(per_row(score, [("score", pa.float64())], text), schema)


def labelled_texts(spark: SparkSession, tables_dir: str, label: str, value: int, limit: int) -> list[str]:
    """At most ``limit`` texts with a label, none of the held-out fifth, spread over the table."""
    labels = read_table(spark, tables_dir, "labels").where((F.col(label) == value) & ~held_out()).select("doc_id")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return [row.text or "" for row in rows.orderBy("doc_id").toLocalIterator()]


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every whole document for toxicity, with a machine fitted on a bounded labelled sample."""
    model = learn(*(labelled_texts(spark, tables_dir, "toxic", value, LABELLED_TEXTS) for value in (1, 0)))
    scored = toxicity_scores(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
