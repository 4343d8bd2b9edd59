"""Near copies, benchmark search, language model, code search and mixing against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordcensus.llm import code_search, components, decontamination, language_model, mixing, simhash
from wordcensus.llm.elias_fano import EliasFano
from wordcensus.plans.tables import read_table


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(40, 41), (41, 40), (50, 50), (None, 3), (60, 41)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, 40: 40, 41: 40, 60: 40}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_fingerprints_match_brute_force(spark):
    random.seed(5)
    prints = {random.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        prints |= {p ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(4)}
        prints.add(p ^ 0b111 << 61)
    signed = [p - (1 << 64) * (p >> 63) for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    want = smallest_reachable(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {p: found.get(p, p) for p in signed} == want


def test_near_copies_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text), (9, text + " end"), (1, None), (2, " "), (7, "a b"), (8, "A  b"), (None, text), (10, "x y z q"), (10, "x y z q")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("surplus_id", F.lit(1))
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found >= {(5, 3), (3, 3), (None, 3), (1, 1), (2, 1), (7, 7), (8, 7), (10, 10)}
    assert simhash.fingerprint("") == 0
    left = {r.doc_id for r in simhash.first_of_each_group(docs).collect()}
    assert {3, 1, 7, 10} <= left and not left & {5, 2, 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: a repeated id with an unrelated text, an exactly repeated row, and copies under other ids.
    one, two, three = ("a text about whales and the sea", "notes on growing beans in a small garden", "the price of bread in old towns")
    rows = [(1, one), (4, one), (4, two), (5, three), (5, three), (6, three), (7, "alone"), (None, one)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (4, two), (5, three), (7, "alone"), (0, one)])


def test_benchmark_items_are_found(spark, sf001):
    docs, items = read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark")
    held = docs.alias("d").join(F.broadcast(items.alias("i")), F.expr("contains(d.text, i.text)")).select("doc_id", "item_id").collect()
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()}
    assert {tuple(r) for r in held} <= found and len(found) <= 1.1 * len(held) + 2


def test_shared_part_matches_plain_subsequence():
    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *next_row(row, x, b)]
        return row[-1]

    def next_row(row, x, b):
        left = 0
        for i, y in enumerate(b):
            left = row[i] + 1 if x == y else max(row[i + 1], left)
            yield left

    r = random.Random(5)
    for _ in range(60):
        item = decontamination.as_item(1, " ".join(r.choices("abcdefghij", k=r.randint(1, 30))), "a")
        words = [w.encode() for w in r.choices("abcdefghijklmnop", k=r.randint(1, 120))]
        n, at = len(item.words), decontamination.STRIDE * r.randint(0, (len(words) - 1) // decontamination.STRIDE)
        first, last = max(0, at - n), min(len(words), at + 2 * decontamination.STRIDE + n)
        size, step = n + n // 2 + 1, max(n // 4, 1)
        stretches = [words[i:i + size] for i in range(first, max(last - size, first) + step, step)]
        best = max((common(s, item.words) / n for s in stretches if b"a" in s), default=0.0)
        assert decontamination.shared_part(words, at, item) == pytest.approx(best)
        for least in (0.3, 0.6):
            assert decontamination.shared_part(words, at, item, least) == pytest.approx(best if best >= least else 0.0)


def test_reworded_item_and_odd_rows(spark):
    item = "The old clock in the market square stopped at noon. Nobody knew why the silver bell rang thirteen times."
    near = item.replace("old", "ancient").replace("Nobody", "no one").replace("market", "main")
    docs = spark.createDataFrame(
        [(1, "start " * 60 + near + " more" * 60), (2, "The market was closed at noon and the bell was silent."), (3, None), (4, ""), (5, item), (5, item), (None, item)],
        "doc_id int, text string")
    items = spark.createDataFrame([("a", item), ("b", None), ("c", "!")], "item_id string, text string")
    found = sorted((r.doc_id or 0, r.item_id) for r in decontamination.contaminated(docs, items).collect())
    assert found == [(0, "a"), (1, "a"), (5, "a"), (5, "a")]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), items).count() == 0


def test_long_items_are_found(spark):
    r = random.Random(3)
    items = [" ".join(f"term{r.randrange(20_000)}" for _ in range(3000)) for _ in range(40)]
    rows = [(1, "start " * 70 + items[7] + " end" * 70), (2, " ".join(items[7].split()[:200])), (3, " ".join(f"other{r.randrange(5000)}" for _ in range(900)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    assert [(x.doc_id, x.item_id, x.shared) for x in found] == [(1, 7, 1.0)]


@pytest.mark.parametrize("n, universe", [(1000, 10**6), (5000, 6000), (3, 10**12), (1, 1), (2000, 2**40)])
def test_elias_fano_round_trip(n, universe):
    random_numbers = np.random.default_rng(n)
    values = np.unique(random_numbers.integers(0, universe, n))
    asked = np.concatenate([values, random_numbers.integers(0, universe, 2000)])
    at = {v: i for i, v in enumerate(values.tolist())}
    assert EliasFano.of(values, universe).find(asked).tolist() == [at.get(x, -1) for x in asked.tolist()]


def test_few_and_many_searches_agree():
    values = np.unique(np.random.default_rng(8).integers(0, 1 << 30, 5000))
    coded, asked = EliasFano.of(values, 1 << 30), np.append(values[::50], values[::50] + 1)
    assert coded.decoded().tolist() == values.tolist()
    for search in (coded.find, coded.below):
        assert search(asked).tolist() == [search(asked[i:i + 1])[0] for i in range(len(asked))]


def test_words_of_many_texts():
    random.seed(3)
    texts = ["before the slice", "", " ", "A b", "b", "b\0", " x\ty\x0b\x0c\rz\n", "\x1ca\x1d É", "longer" * 9 + " " + "longer" * 9 + "x", "", "end"]
    texts += ["".join(random.choice("aB \n\x1f\x0eé") for _ in range(random.randrange(20))) for _ in range(500)]
    hashes, sizes = language_model.split_words(pa.array(texts)[1:])
    words = [language_model.tokens(t)[:-1] for t in texts[1:]]
    assert sizes.tolist() == [len(w) for w in words]
    pairs = set(zip((w for text in words for w in text), hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_word_counts_reach_shards_in_few_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD", 20_000)
    monkeypatch.setattr(language_model, "NUMBERED", 300)
    texts = read_table(spark, sf001, "documents").select(F.lit(False).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    counts = language_model.word_counts(texts).persist()
    deal = language_model.Deal.of(counts, counts.agg(F.sum("uses")).first()[0])
    assert 1 < deal.shards and 0 < language_model._successors(texts, deal).count() <= deal.shards ** 2


def plain_model(training, single):
    """log10 probability of a word after two others, from counts in dictionaries."""
    pairs, triples = Counter(), Counter()
    for words in training:
        words = [b"", b"", *words]
        pairs.update(zip(words[1:], words[2:]))
        triples.update(zip(words, words[1:], words[2:]))
    totals, left = Counter(), Counter()
    for grams in (pairs, triples):
        for gram, n in grams.items():
            totals[gram[:-1]] += n
            left[gram[:-1]] += n if n < 2 else 0.5

    def chance(*gram):
        if len(gram) == 1:
            return single(gram[0])
        context, n = gram[:-1], (pairs, triples)[len(gram) - 2][gram]
        if not totals[context]:
            return chance(*gram[1:])
        return (n - 0.5 if n > 1 else 0) / totals[context] + left[context] / totals[context] * chance(*gram[1:])

    return chance


@pytest.mark.parametrize("shard, numbered", [(language_model.SHARD, language_model.NUMBERED), (5_000, 300)])
def test_language_model_scores(spark, sf001, monkeypatch, shard, numbered):
    monkeypatch.setattr(language_model, "SHARD", shard)
    monkeypatch.setattr(language_model, "NUMBERED", numbered)
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (None, "never seen"), (-2, "of"), (-2, "of")], docs.schema))
    rows = language_model.scored(docs, "doc_id % 10 = 0").collect()
    texts = {r.doc_id: language_model.tokens(r.text or "") for r in docs.collect()}
    training = [t for i, t in texts.items() if i is not None and i % 10] + [texts[-2]]
    counts = Counter(w for t in training for w in t)
    total, size = sum(counts.values()), len(counts)
    chance = plain_model(training, lambda w: (counts[w] + 0.1) / (total + 0.1 * (size + 1)))
    assert len(rows) == docs.count()
    for r in rows:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10(chance(w)) for w in words))
        # A stored probability is off by half a step of its table at most.
        assert r.score == pytest.approx(sum(math.log10(chance(*gram)) for gram in zip([b"", b"", *words], [b"", *words], words)), abs=0.02 * len(words))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_language_model_without_training_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string").withColumn("row", F.lit(1)).withColumn("word", F.lit("x"))
    found = {(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in language_model.scored(docs, "true").collect()}
    assert found == {(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)}
    assert language_model.scored(docs.limit(0), "false").count() == 0


def test_trie_probabilities_sum_to_one():
    text = np.random.default_rng(4).integers(0, 5, 400)
    pairs = language_model.Tally()
    pairs.add(text[1:-1] * 5 + text[2:])
    trie = language_model.Trie(np.array([0.3, 0.3, 0.2, 0.1, 0.1]), pairs, lambda: iter([(text[:-2], text[1:-1], text[2:])]))
    for first in range(5):
        for second in range(5):
            chances = 10 ** trie.log_probabilities(np.full(5, first), np.full(5, second), np.arange(5))
            assert chances.sum() == pytest.approx(1, abs=0.02)


def test_code_search_is_exact(spark):
    r = np.random.default_rng(2)
    vectors = [(i, r.standard_normal(40).tolist()) for i in range(300)] + [(300 + i, [1.0] * 40) for i in range(50)]
    vectors += [(400, None), (None, [1.0]), (401, [-1.0]), (402, []), (7, [1.0] * 40)]
    table = spark.createDataFrame(vectors, "vec_id int, embedding array<float>")
    found = code_search.nearest_codes(table, table.where("vec_id % 20 = 0"), k=12).collect()
    codes = [(i, [x > 0 for x in v] + [False] * (40 - len(v))) for i, v in vectors if i is not None and v is not None]
    for query, code in ((i, c) for i, c in codes if i % 20 == 0):
        want = sorted((sum(a != b for a, b in zip(code, c)), i) for i, c in codes if i != query)[:12]
        assert [(x.distance, x.neighbour_id) for x in sorted((x for x in found if x.query_id == query), key=lambda x: x.rank)] == want
    assert code_search.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_mix_meets_targets(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    aims = {"en": 0.25, "de": 0.25, "es": 0.25, "fr": 0.25}
    rates = mixing.mixed(docs, aims, "lang")
    expected = rates.select(F.explode("domains").alias("d", "p"), "n_words", "rate").groupBy("d").agg(F.sum(F.expr("n_words * rate * p")).alias("n")).collect()
    total = rates.agg(F.sum("n_words")).first()[0]
    assert rates.count() == docs.count() and rates.where("rate < 0").count() == 0
    assert all(r.n == pytest.approx(aims[r.d] * total, rel=0.02) for r in expected)
    right = rates.join(docs.select("doc_id", "lang"), "doc_id").where("domains[lang] > 0.5").count()
    assert right >= 0.97 * docs.where("lang IS NOT NULL").count()


def test_mix_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, None), (None, "", "y"), (3, "c c c", "y")], "doc_id int, text string, lang string")
    assert mixing.mixed(docs, {"x": 1.0}, "lang").count() == 4
    assert {r.rate for r in mixing.mixed(docs.withColumn("lang", F.lit(None).cast("string")), {"x": 1.0}, "lang").collect()} == {1.0}
    assert mixing.mixed(docs.limit(0), {"x": 1.0}, "lang").count() == 0
