"""Phrases, source divergence and fingerprints against plain-Python versions on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wagelake.llm import collocations, divergence, fingerprints
from wagelake.llm.text import split_words, text_blocks

DOCS = "doc_id long, lang string, source string, text string, count string, term string, w1 string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "Ärger", "ÄRGER", "it's", "x-ray", "a", "b", "c", "(d)", "日本", "q\x01r", " e"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "!? "]

    def text():
        return "".join(word + rng.choice(ends) for word in rng.choices(words, range(15, 0, -1), k=rng.randint(0, 60)))

    rows = [(i, rng.choice(["en", "en", "EN", "fr", None]), rng.choice("AAAAb") if i % 7 else None, text()) for i in range(300)]
    rows += [rows[5]] * 40 + [(900, "en", "null", None), (901, "only", "one", ""), (902, "two", "a", "."), (903, "two", "b", " ")]
    rows.append((904, "en", "long", "the of " * 20000))
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], DOCS).repartition(6)


def test_words_of_a_block():
    texts = pa.array(["skipped", " Ab,c  d\tÄ", None, "", "e", ",,f g,", "h"]).slice(1)
    words = split_words(texts, b",")
    assert words.vocabulary.take(pa.array(words.codes)).to_pylist() == ["ab", "c", "d", "Ä", "e", "f", "g", "h"]
    assert words.rows.tolist() == [0, 0, 0, 0, 3, 4, 4, 5]
    assert [len(set(words.pieces[[i, i + 1]])) for i in range(7)] == [2, 1, 1, 2, 2, 1, 2]
    assert len(split_words(pa.array([None, "", " "], pa.string())).codes) == 0
    blocks = list(text_blocks(iter([pa.RecordBatch.from_arrays([texts], names=["t"])]), 0, size=4))
    assert sum(len(b) for b in blocks) == 6 and len(blocks) > 2


def _strongest_phrases(rows, least, most, top):
    found, result = defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found["und" if lang is None else lang].update(
                tuple(words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1)
            )
    for lang, counts in found.items():
        n = sum(a for phrase, a in counts.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        inside = Counter()
        for phrase, a in frequent.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + (i > 0)):
                    inside[phrase[i:j]] = max(inside[phrase[i:j]], a)
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in inside or 100 * inside[phrase] < 80 * a:
                score, cut = min((2000000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("least,most,top", [(30, 4, 2000), (3, 3, 15)])
def test_phrases_equal_a_count_of_all_runs_of_words(docs, least, most, top):
    expected = _strongest_phrases(docs.select("lang", "text").collect(), least, most, top)
    found = collocations.collocations(docs, least, most, top=top)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 10
    assert collocations.collocations(docs.limit(0)).count() == 0


def _divergence(rows, least, top):
    holders, counts, groups, result = defaultdict(Counter), defaultdict(Counter), set(), []
    for lang, source, text in rows:
        group = (lang or "", source or "")
        found = Counter(re.findall(divergence.TERM_PATTERN, (text or "").translate(LOWER)))
        holders[group[0]].update(set(found))
        counts[group].update(found)
        groups.add(group)
    for lang in {group[0] for group in groups}:
        kept = [term for term, documents in holders[lang].items() if documents >= least]
        sources = [group[1] for group in groups if group[0] == lang]

        def shares(count):
            total = sum(map(count, kept)) + 5 * len(kept)
            return {term: 1 + 10**9 * (count(term) + 5) // total for term in kept}

        share = {s: shares(counts[lang, s].__getitem__) for s in sources}
        whole = shares(lambda term: sum(counts[lang, s][term] for s in sources))
        for s in sources:
            others = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((whole[t] - share[s][t], t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > whole[t])
            for part, items in (("pair", others), ("term", terms[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


@pytest.mark.parametrize("least,top", [(30, 50), (2, 3)])
def test_divergence_equals_a_count_per_document(docs, least, top):
    expected = _divergence(docs.select("lang", "source", "text").collect(), least, top)
    found = divergence.source_divergence(docs, least, top)
    assert sorted(map(tuple, found.collect())) == expected and {row[2] for row in expected} == {"pair", "term"}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_fingerprints_estimate_the_weighted_jaccard_similarity():
    rng = random.Random(3)
    one, other, exact = [], [], []
    for i in range(300):
        a, b, c = ([f"{i}w{int(rng.expovariate(0.05))}" for _ in range(rng.randint(5, 200))] for _ in range(3))
        one.append(" ".join(a + b).upper())
        other.append("\n".join(b + c))
        a, b = Counter(a + b), Counter(b + c)
        exact.append(sum((a & b).values()) / sum((a | b).values()))
    error = fingerprints.likeness(*(fingerprints.fingerprint_texts(pa.array(t), 256) for t in (one, other))) - exact
    # The standard error of 256 samples is 0.031 at most, that of the mean over all pairs 0.002.
    assert abs(error.mean()) < 0.006 and error.std() < 0.035


def test_fingerprint_columns(spark, docs):
    texts = docs.selectExpr("*", "concat(text, ' end') AS fingerprints")
    found = fingerprints.add_fingerprints(texts, {"text": "count", "fingerprints": "other"})
    assert found.columns == [*texts.columns, "other"]
    found = found.withColumn("same", fingerprints.likeness_column("count", "other")).collect()
    values = defaultdict(set)
    for row in found:
        values[row.text or ""].add(row["count"])
        if row.fingerprints is not None:
            values[row.fingerprints].add(row.other)
            assert 0 <= row.same <= 1 and (row.same > 0.5 or len(row.text) < 60)
    assert all(len(v) == 1 for v in values.values()) and values[""] == {"00" * fingerprints.SAMPLES}
    empty = fingerprints.add_fingerprints(docs.limit(0), {"text": "f"})
    assert empty.count() == 0
    nothing = spark.createDataFrame([(None, None), ("00ff", None)], "a string, b string")
    assert [r[0] for r in nothing.select(fingerprints.likeness_column("a", "b")).collect()] == [None, None]
    assert np.all(fingerprints.likeness(np.zeros((1, 4)), np.zeros((1, 4))) == 1)
