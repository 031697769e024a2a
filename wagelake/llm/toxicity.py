"""Toxic passages and document scores from a linear-chain random field.

Labels say only whether a document is toxic, so tokens are labelled first:
words and word beginnings that occur in many toxic training documents and
hardly in others are evidence, graded by strength; a training token is toxic if
it is evidence in a toxic document. A conditional random field with the states
clean and toxic is then fitted to these token labels. Words without evidence
all look alike to it, so a run of them is one matrix power with a closed form,
and exact forward-backward sums visit only the few words with evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import ship_package

# Labelled documents that are used for learning, at most.
TRAINING_DOCUMENTS = 20_000
# Characters of a word that may be evidence besides the whole word.
BEGINNINGS = (4, 5)
# Labelled documents whose token sequences the random field is fitted to, at most.
FIELD_DOCUMENTS = 4_000
# Evidence occurs in this share of the toxic training documents at least, so
# there are at most (evidence per document) / share pieces of it.
LEAST_SHARE = 0.005
# Times that evidence is likelier in toxic than in other documents, by grade.
GRADES = (8.0, 100.0)
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-"
WORD = re.compile(r"\S+")


def _evidence_keys(word: str) -> list[str]:
    """The word, marked as whole, and its beginnings."""
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents that hold each word or beginning."""
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
            words = {word.strip(PUNCTUATION) for word in set((text or "").lower().split())}
            counts[toxic].update({key for word in words if word for key in _evidence_keys(word)})
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in reversed(counts))],
            names=["key", "toxic", "other"],
        )


def _find_uses(batches: Iterator[pa.RecordBatch], candidates: frozenset[str]) -> Iterator[pa.RecordBatch]:
    """Each candidate with a hash of the words before and after it."""
    for batch in batches:
        rows = []
        for text, label in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.lower().split()
            keys = {word: candidates.intersection(_evidence_keys(word.strip(PUNCTUATION))) for word in set(words)}
            around = ["", *words, ""]
            for at, word in enumerate(words):
                if keys[word]:
                    digest = xxhash.xxh64_intdigest(f"{around[at]} {around[at + 2]}") >> 1
                    rows.extend((key, digest, label) for key in keys[word])
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = [pa.string(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "around", "label"])


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence grades (1 and up) by word or beginning, and the field's weights.

    `weights`: of a toxic state without evidence and with each grade, then of
    the steps clean-toxic, toxic-clean and toxic-toxic. Clean states and the
    step clean-clean have weight 0.
    """

    grades: dict[str, int]
    weights: tuple[float, ...] = field(default=())

    def grade(self, word: str) -> int:
        word = word.strip(PUNCTUATION)
        return max((self.grades.get(key, 0) for key in _evidence_keys(word)), default=0) if word else 0


class _Field:
    """The random field's sums over all state sequences, for many documents."""

    def __init__(self, weights: np.ndarray):
        self.toxic = np.exp(weights[:-3])
        into, back, stay = np.exp(weights[-3:])
        self.step = np.array([[1.0, into], [back, stay]])
        quiet = self.step * np.array([1.0, self.toxic[0]])
        half, root = np.trace(quiet) / 2, math.sqrt((quiet[0, 0] - quiet[1, 1]) ** 2 / 4 + quiet[0, 1] * quiet[1, 0])
        self.most, least = half + root, half - root
        self.lasting = (quiet - least * np.eye(2)) / (self.most - least)
        self.fading = np.eye(2) - self.lasting
        self.ratio = least / self.most

    def run(self, length: np.ndarray) -> np.ndarray:
        """Steps through so many words without evidence, but for the factor most**length."""
        return self.lasting + (self.ratio ** np.asarray(length, float))[..., None, None] * self.fading


def _log_likelihood(weights: np.ndarray, gaps: np.ndarray, grades: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> float:
    """Log probability of all token labels.

    One row per document, those with the most evidence first; `counts` says how
    many words with evidence a document has. One column per such word: `gaps`
    are the words without evidence before it (in column `counts` those at the
    end of the document).
    """
    chain = _Field(weights)
    steps = np.array([[0.0, weights[-3]], [weights[-2], weights[-1]]])
    total = gaps.sum() * math.log(chain.most)
    gold, state, before = 0.0, np.tile([1.0, 0.0], (len(gaps), 1)), np.zeros(len(gaps), int)
    for at in range(gaps.shape[1]):
        open_rows = int(np.searchsorted(-counts, -at, side="right"))
        rows, gap = slice(0, open_rows), gaps[:open_rows, at]
        state[rows] = np.einsum("ni,nij->nj", state[rows], chain.run(gap))
        gold += steps[before[rows], 0][gap > 0].sum()
        before[rows] = np.where(gap > 0, 0, before[rows])
        going = int(np.searchsorted(-counts, -at, side="left"))
        rows, grade, now = slice(0, going), grades[:going, at], toxic[:going, at]
        state[rows] = (state[rows] @ chain.step) * np.stack([np.ones(going), chain.toxic[grade]], 1)
        gold += (steps[before[rows], now] + now * weights[grade]).sum()
        before[rows] = now
        scale = state[rows].sum(1)
        total += np.log(scale).sum()
        state[rows] /= scale[:, None]
    return gold - total - np.log(state.sum(1)).sum()


def _fit_weights(sequences: list[tuple[list[int], list[int], int, int]], rounds: int = 40) -> tuple[float, ...]:
    """Weights of most likely token labels, with a penalty on their squares.

    `sequences`: gaps, grades, toxic label and words at the end of a document.
    The few weights are moved by steps that grow while a slope keeps its sign
    and shrink when it turns.
    """
    sequences = sorted(sequences, key=lambda s: -len(s[1]))
    counts = np.array([len(s[1]) for s in sequences])
    gaps = np.zeros((len(sequences), counts[0] + 1), int)
    grades, toxic = np.zeros_like(gaps), np.zeros_like(gaps)
    for row, (before, found, label, after) in enumerate(sequences):
        gaps[row, : len(found) + 1] = [*before, after]
        grades[row, : len(found)], toxic[row, : len(found)] = found, label
    weights = np.array([-6.0, *([0.0] * len(GRADES)), 0.0, 0.0, 0.0])

    def gain(w: np.ndarray) -> float:
        return _log_likelihood(w, gaps, grades, toxic, counts) - 0.05 * float(w @ w)

    step, last = np.full(len(weights), 0.5), np.zeros(len(weights))
    for _ in range(rounds):
        slope = np.array([np.sign(gain(weights + e) - gain(weights - e)) for e in np.eye(len(weights)) * 1e-3])
        step = np.clip(np.where(slope * last < 0, step * 0.5, step * 1.2), 1e-4, 1.0)
        weights, last = np.clip(weights + slope * step, -25, 25), slope
    return tuple(float(w) for w in weights)


def _graded(model: ToxicityModel, texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], list[int], int]]:
    """Per text: (start, end, grade) of words with evidence, gaps, words at the end."""
    split = [set((text or "").lower().split()) for text in texts]
    grades = {word: grade for word in set().union(*split) if (grade := model.grade(word))}
    for text, words in zip(texts, split):
        found, gaps, last, count = [], [], -1, 0
        if words.isdisjoint(grades):
            yield found, gaps, len((text or "").split())
            continue
        for count, match in enumerate(WORD.finditer(text), 1):
            if grade := grades.get(match[0].lower(), 0):
                found.append((match.start(), match.end(), grade))
                gaps.append(count - 2 - last)
                last = count - 1
        yield found, gaps, count - 1 - last


def _marginals(chain: _Field, gaps: list[int], grades: list[int], after: int) -> list[float]:
    """Probability of the toxic state at each word with evidence."""
    runs = chain.run(np.array([*gaps, after]))
    forward, state = [], np.array([1.0, 0.0])
    for run, grade in zip(runs, grades):
        state = (state @ run @ chain.step) * (1.0, chain.toxic[grade])
        state = state / state.sum()
        forward.append(state)
    result, rest = [], runs[-1].sum(1)
    for at in range(len(grades) - 1, -1, -1):
        both = forward[at] * rest
        result.append(float(both[1] / both.sum()))
        rest = runs[at] @ (chain.step @ (rest * (1.0, chain.toxic[grades[at]])))
        rest = rest / rest.sum()
    return result[::-1]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Fits the model to labelled documents, at most `TRAINING_DOCUMENTS`.

    Documents beyond that are left out by a hash of their id. Only texts and
    labels are used; rows with a null label or text teach nothing, and without
    any toxic document every text scores low.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("label_id"), F.col(label_column).cast("int").alias("label"))
        .join(docs.select(F.col(id_column).alias("label_id")), "label_id", "left_semi")
        .orderBy(F.xxhash64("label_id"), "label_id", "label")
        .limit(TRAINING_DOCUMENTS)
    )
    known = docs.where(F.col(text_column).isNotNull()).join(chosen, F.col(id_column) == F.col("label_id"))
    known = known.select(F.col(text_column).alias("text"), "label").distinct().checkpoint()
    totals = dict(known.groupBy("label").count().collect())
    if not totals.get(1):
        return ToxicityModel({}, (-20.0, *([0.0] * len(GRADES)), 0.0, 0.0, 0.0))
    counts = known.mapInArrow(_count_evidence, "key string, toxic long, other long")
    counts = counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    times = (F.col("toxic") / totals[1]) / ((F.col("other") + 0.5) / (totals.get(0, 0) + 1))
    grade = sum(F.when(times >= least, 1).otherwise(0) for least in GRADES)
    # Chance alone would give fewer than one of all words and beginnings so
    # uneven a split: the log likelihood ratio must exceed the log of their number.
    share = totals[1] / sum(totals.values())
    both = F.col("toxic") + F.col("other")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.col("other") / (both * max(1 - share, 1e-9)))
    ).otherwise(0)
    counts = counts.checkpoint()
    strong = (F.col("toxic") > 0) & (surprise > math.log(counts.count() + 1) + 1) & (times >= GRADES[0])
    found = counts.where((F.col("toxic") >= LEAST_SHARE * totals[1]) & strong)
    candidates = frozenset(row.key for row in found.select("key").collect())
    # Copies of a toxic document repeat all of its words, so what counts in the
    # end is in how many different surroundings a word occurs.
    uses = known.mapInArrow(lambda b: _find_uses(b, candidates), "key string, around long, label int").distinct()
    uses = uses.groupBy("key").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    model = ToxicityModel(dict(uses.where(strong).select("key", grade).collect()))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = (column.to_pylist() for column in batch.columns)
            rows = [(gaps, [f[2] for f in found], label, after) for (found, gaps, after), label in zip(_graded(model, texts), toxic)]
            names = ["gaps", "grades", "label", "after"]
            kinds = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    chosen = known.orderBy(F.xxhash64("text")).limit(FIELD_DOCUMENTS)
    rows = chosen.mapInArrow(sequences, "gaps array<int>, grades array<int>, label int, after int").collect()
    return ToxicityModel(model.grades, _fit_weights([tuple(row) for row in rows]))


def toxicity_column(text: str, model: ToxicityModel):
    """Column expression: struct of `score` (0 to 1) and toxic `spans`.

    The score is the probability that at least one word is toxic, from the
    words' own probabilities. Spans are (start, end, probability) of words that
    are toxic rather than not, in characters from 0. Null, empty and blank
    texts score 0 and have no spans.
    """
    chain = _Field(np.array(model.weights))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    @F.arrow_udf("score double, spans array<struct<start: int, end: int, probability: double>>")
    def scored(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for at in range(0, len(texts), 256):
            for found, gaps, after in _graded(model, texts.slice(at, 256).to_pylist()):
                toxic = _marginals(chain, gaps, [f[2] for f in found], after) if found else []
                scores.append(1.0 - math.prod(1.0 - p for p in toxic))
                spans.append([{"start": a, "end": b, "probability": p} for (a, b, _), p in zip(found, toxic) if p > 0.5])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))], ["score", "spans"])

    return scored(F.col(text))
