"""Mixing, sharding, pseudonyms, tokens, scores and toxicity on made-up texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wagelake.llm import bpe, mixing, ngrams, pseudonyms, sharding, toxicity

DOCS = "doc_id long, text string, source string, size string"


def _corpus(spark, count=400):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("abcdefg", k=rng.randint(1, 60))), rng.choice(["a", "b", "b", "b", "Z", None]), "x") for i in range(count)]
    return spark.createDataFrame([*rows, (900, None, "a", "x"), (901, "", "empty", None), rows[0], rows[0]], DOCS)


def test_sources_meet_their_targets(spark):
    docs = _corpus(spark)
    plan = [r.asDict() for r in mixing.mixing_plan(docs).collect()]
    sizes = Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
    # By code point, null last: Z 1, a 2, b 3, empty 1, null 2.
    weights = {"Z": 1, "a": 2, "b": 3, "empty": 1, None: 2}
    targets, open_sources = {}, set(weights)
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > 3 * sizes[s]}
        if not above:
            break
        targets |= {s: 3 * sizes[s] for s in above}
        open_sources -= above
    targets |= share
    for source, target in targets.items():
        rows = [r for r in plan if r["source"] == source]
        assert all(math.isclose(r["target"], target) and r["source_size"] == sizes[source] and 0 <= r["copies"] <= 3 for r in rows)
        assert abs(sum(r["copies"] * r["size"] for r in rows) - target) <= 60
    assert len(plan) == docs.count()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter()
    for row in plan:
        copies[row["id"]] += row["copies"]
    assert Counter(r.doc_id for r in mixed.collect()) == +copies
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    docs = _corpus(spark)
    found = sorted(map(tuple, sharding.assign_shards(docs, 5).select("shard", "slot", "doc_id", "size").collect()))
    assert len(found) == docs.count() and [r[2] for r in found] == sorted(r[2] for r in found)
    sizes = [sum(r[3] for r in found if r[0] == shard) for shard in range(5)]
    assert max(sizes) - min(sizes) <= 2 * max(r[3] for r in found)
    for shard in range(5):
        slots = [r[1] for r in found if r[0] == shard]
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    text = "a@b.example.org 10.0.0.1 4111 1111 1111 1111 +1 (212) 555-0100 1999-12-31 password=0123abcdef"
    left = "4111 1111 1111 1112, 10.0.0.999, 2001-02-30, version 1.2.3"
    docs = spark.createDataFrame([(1, text, "s", "x"), (2, f"x {text}", None, None), (3, left, "", ""), (4, None, "", ""), (5, "", "", "")], DOCS)
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key", count_column="n").collect()}
    new = rows[1].text
    assert rows[1].n == 6 and rows[2].text == f"x {new}" and not set(new.split()) & (set(text.split()) - {"+1"})
    shape = r"\w@\w\.\w{7}\.org \d+\.\d+\.\d+\.\d+ 4\d{3} \d{4} \d{4} \d{4} \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4} [12]\d{3}-[01]\d-[0-3]\d password=[0-9a-f]{10}"
    assert __import__("re").fullmatch(shape, new)
    digits = [int(c) for c in new.split(" ", 2)[2][:19] if c.isdigit()]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert (rows[3].text, rows[4].text, rows[5].text) == (left, None, "")


def test_values_beside_other_digits_are_replaced(spark):
    # Made-up values: test card numbers and fictitious phone numbers.
    card, amex, phone = "4111 1111 1111 1111", "3782 822463 10005", "212-555-0100"
    cases = {
        f"{card} 123": [card],
        f"{card}-123": [card],
        "12 4111111111111111": ["4111111111111111"],
        f"1234 {card} 12/27": [card],
        f"{amex} 1234": [amex],
        f"2024 {phone}": [phone],
        "2024 212555-0100": ["212555-0100"],
        f"{card} {phone} 1999-12-31 7": [card, phone, "1999-12-31"],
        f"212 555 {card}": [card],
        f"4111 1111 1111 1112 {phone}": [phone],
        "6212 3456 7890 1234 569": ["6212 3456 7890 1234 569"],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    alone = spark.createDataFrame([(0, value) for values in cases.values() for value in values], "doc_id long, text string")
    values = [value for found in cases.values() for value in found]
    new = dict(zip(values, (r.text for r in pseudonyms.pseudonymise(alone.coalesce(1), "key").collect())))
    assert all(old != value for old, value in new.items())
    for row in pseudonyms.pseudonymise(docs, "key", count_column="n").collect():
        text = list(cases)[row.doc_id]
        expected = text
        for value in cases[text]:
            expected = expected.replace(value, new[value])
        assert (row.text, row.n) == (expected, len(cases[text]))


def test_grouping_and_punctuation_keep_values_linked(spark):
    # Made-up values, each written in several ways.
    written = [
        ("card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]),
        ("phone", ["212-555-0100", "(212) 555-0100", "212.555.0100"]),
        ("secret", ["password=abc123def", "password=abc123def,", "(password=abc123def).", "password=abc123def; "]),
    ]
    docs = spark.createDataFrame([(kind, f"x {text}") for kind, texts in written for text in texts], "kind string, text string")
    found = {}
    for row in pseudonyms.pseudonymise(docs, "key", count_column="n").collect():
        assert row.n == 1
        found.setdefault(row.kind, set()).add("".join(c for c in row.text if c.isalnum()))
    assert {kind: len(values) for kind, values in found.items()} == {"card": 1, "phone": 1, "secret": 1}


def test_different_dates_get_different_pseudonyms(spark):
    days = spark.range(73049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    after = pseudonyms.pseudonymise(days.sample(0.02, 1), "key")
    assert after.distinct().count() == after.count()


@pytest.fixture(scope="module")
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_library_on_whole_texts(spark, tokenizer_file, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " \n", "It's the  end of\x1cit <|endoftext|> İΣ é !!'s 123", "x" * 9000]
    texts += ["".join(rng.choices("ab's!é😀 1", k=9000)).replace(" ", "") for _ in range(3)]
    tokenizer = bpe.load_tokenizer(bpe.read_definition(tokenizer_file))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_texts(docs, tokenizer_file, decoded="back").withColumn("again", bpe.decoded_column("ids", tokenizer_file)).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == row.again == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("alphabet", ["ab", "'s!t", "é😀ñab", "İıσΣßé́ö가각", "abc123.,'dmlrev"])
def test_joined_pieces_equal_whole_runs(tokenizer_file, alphabet):
    tokenizer, rng = bpe.load_tokenizer(bpe.read_definition(tokenizer_file)), random.Random(alphabet)
    for _ in range(60):
        run = "".join(rng.choices(alphabet, k=rng.randint(50, 700)))
        assert bpe.encode_long_runs(tokenizer, [run], 40)[0] == tokenizer.encode(run, add_special_tokens=False).ids


def test_language_model_counts_and_improves_on_word_counts(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "TASK_WORDS", 500)
    rng = random.Random(6)
    follow = {a: rng.choices("abcdefgh", k=2) for a in "abcdefgh"}
    rows = [(900, None), (901, ""), (902, "NEW A")]
    for i in range(200):
        words = ["a"]
        while rng.random() < 0.95:
            words.append(rng.choice(follow[words[-1].lower()]))
        rows.append((i, " ".join(words).upper() if i % 2 else " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    split = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, words in split.items() if i < 150 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in ngrams.score_texts(docs, docs.doc_id < 150).collect()}
    for i, words in split.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].score < 0
    unseen = range(150, 200)
    assert sum(found[i].score for i in unseen) > 0.8 * sum(found[i].base_score for i in unseen)
    assert {r.score for r in ngrams.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_language_model_equals_a_brute_force_model(spark, monkeypatch):
    """Every predecessor has its own counts, however rare or frequent words and pairs are."""
    monkeypatch.setattr(ngrams, "TASK_WORDS", 300)
    rng = random.Random(11)
    rows = [(900, None), (901, ""), (902, "never seen words"), (903, "w1 " * 500)]
    for i in range(160):
        rows.append((i, " ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(30)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    split = {i: (t or "").split() for i, t in rows}
    pairs = Counter(p for i, words in split.items() if i < 120 for p in zip([None, *words], [*words, ""]))
    words, followed = Counter(), Counter()
    for (before, word), times in pairs.items():
        words[word] += times
        followed[before] += times
    total, equal = sum(words.values()), 1 / (len(words) + 1)

    def bucket(before):
        return math.ceil(math.log2(max(followed[before], 1) + 1))

    weights = {bucket(before): [1 / 3] * 3 for before in followed}
    for _ in range(60):
        sums = {key: [0.0] * 3 for key in weights}
        for (before, word), times in pairs.items():
            mix = weights[bucket(before)]
            parts = [mix[0] * (times - 1) / max(followed[before] - 1, 1), mix[1] * (words[word] - 1) / (total - 1), mix[2] * equal]
            for at, part in enumerate(parts):
                sums[bucket(before)][at] += times * part / sum(parts)
        weights = {key: [value / sum(values) for value in values] for key, values in sums.items()}

    def score(text):
        result = 0.0
        for before, word in zip([None, *text], [*text, ""]):
            mix = weights[bucket(before)]
            result += math.log10(mix[0] * pairs[before, word] / max(followed[before], 1) + mix[1] * words[word] / total + mix[2] * equal)
        return result

    for share in (0, 0.005, 2):  # all, some and no words and pairs are known to every task
        monkeypatch.setattr(ngrams, "FREQUENT_SHARE", share)
        monkeypatch.setattr(ngrams, "PAIR_SHARE", share)
        found = {r.doc_id: r.score for r in ngrams.score_texts(docs, docs.doc_id < 120).collect()}
        assert found.keys() == split.keys()
        for i, text in split.items():
            assert math.isclose(found[i], score(text), rel_tol=0.01), (share, i)


def test_toxic_documents_are_told_apart_with_offsets(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = rng.choices([f"w{n}" for n in range(300)], k=60)
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["blurgh", f"zonkel{rng.randrange(900)}", "Fleeb!"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 400] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    found = {r.doc_id: r for r in docs.select("doc_id", "text", toxicity.toxicity_column("text", model).alias("t")).select("doc_id", "text", "t.*").collect()}
    assert found[900].score == found[901].score == 0.0 and found[900].spans == []
    right = [(found[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 400]
    assert sum(right) >= 0.97 * len(right)
    marked = {found[i].text[s.start : s.end][:5] for i in found for s in found[i].spans}
    assert marked <= {"blurg", "zonke", "Fleeb"} and marked
    nothing = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert docs.select(toxicity.toxicity_column("text", nothing)["score"].alias("s")).agg(F.max("s")).first()[0] == 0.0
