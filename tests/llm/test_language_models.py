import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import gru, language_id, language_model
from tests.llm import brute
from tests.llm.texts import documents, ordered, shared_passages


def in_two_languages(count):
    """Texts of words with different letter habits, and some without a language."""
    rng = random.Random(1)
    def word(first, second):
        return "".join(rng.choice(first) + rng.choice(second) for _ in range(rng.randint(1, 4)))
    kinds = {"aa": ("ptk", "aio"), "bb": ("shlr", "eéu")}
    return [(n, " ".join(word(*kinds[lang]) for _ in range(rng.randint(8, 60))), lang)
            for n in range(count) for lang in [rng.choice(["aa", "bb"])]]


def test_languages_of_held_out_documents(spark):
    rows = in_two_languages(400)
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !? 3", "aa"), (903, "Ж" * 400, None),
           (904, "pati koka", None), (905, "½ Ⅷ ² ①", "aa"), (906, "½pati²koka", None)]
    docs = spark.createDataFrame([(*r, 5) for r in rows + odd],
                                 "doc_id bigint, text string, lang string, mark int")
    got = {r.doc_id: r for r in language_id.predict_languages(docs).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    right = [got[i].lang_pred == lang for i, _, lang in rows if got[i].held_out]
    assert sum(right) >= 0.98 * len(right)
    assert [got[i].lang_pred for i in (900, 901, 902, 905)] == ["und"] * 4
    assert [got[i].lang_pred for i in (904, 906)] == ["aa"] * 2
    assert got[900].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    kept = language_id.with_known_language(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert not ids & {900, 901, 902, 903, 905} and len(ids) >= 0.98 * len(rows)


def test_labels_of_held_out_documents_teach_nothing(spark):
    rows = in_two_languages(150)
    def out(swap):
        docs = [(i, t, swap if zlib.crc32(str(i).encode()) % 3 == 1 else x) for i, t, x in rows]
        table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
        return ordered(language_id.predict_languages(table).collect())
    assert out("cc") == out(None)


def test_language_id_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None), (3, None, None)],
                                 "doc_id bigint, text string, lang string")
    assert {r.lang_pred for r in language_id.predict_languages(docs).collect()} == {"und"}
    assert language_id.predict_languages(docs.limit(0)).count() == 0


def test_word_scores_match_definition():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(60)]
    order = language_id.ORDER
    grams = Counter(line[k:k + order] for line in map(language_id.padded, words)
                    for k in range(len(line) - order + 1))
    codes = np.array([[ord(c) for c in g] for g in grams], np.uint32)
    model = language_id.Models.fit(["x"], np.zeros(len(grams), int), codes,
                                   np.array(list(grams.values())))
    asked = [*words[:20], "", "a", "zz", "abzab", "cabcabcab"]
    told = [brute.smoothed_score(grams, language_id.padded(w), order, language_id.DISCOUNT)
            for w in asked]
    assert model.word_scores(asked)[:, 0].tolist() == pytest.approx(told)


@pytest.mark.parametrize("carried", [1030, 200_000])
def test_base_scores_match_definition(spark, monkeypatch, carried):
    monkeypatch.setattr(language_model, "CARRIED_WORDS", carried)
    rng = random.Random(7)
    rows = shared_passages(120)
    rows += [(1000 + n, " ".join(f"v{rng.randrange(3000)}" for _ in range(90))) for n in range(60)]
    rows += rows[30:35]
    got = language_model.score_documents(documents(spark, rows)).collect()
    told = brute.base_scores(rows, lambda i: zlib.crc32(str(i).encode()) % 5 == 1)
    def rounded(r):
        return (*r[:5], round(r[5], 6))
    assert ordered(map(rounded, map(tuple, got))) == ordered(map(rounded, told))
    assert all(r.score < 0 for r in got)


def test_network_learns_the_order_of_words():
    rng = np.random.default_rng(2)
    tokens = [0]
    while len(tokens) < 20_000:
        tokens.append(int(tokens[-1] * 3 + rng.integers(2)) % 50)
    tokens = np.array(tokens)
    weights = gru.new_weights(50, np.full(5, 0.2), np.full((5, 10), 0.1))
    sizes = np.full(200, 100)
    given = (tokens, sizes, tokens % 5, tokens // 5, 0)
    before = gru.text_scores(weights, *given).mean()
    memory: dict = {}
    for _ in range(40):
        gru.train(weights, *given, memory)
    assert before == pytest.approx(-math.log(50), abs=1e-3)
    assert gru.text_scores(weights, *given).mean() > -2


def test_scores_of_empty_tables_and_texts(spark):
    assert language_model.score_documents(documents(spark, [])).count() == 0
    got = language_model.score_documents(documents(spark, [(3, None)])).collect()
    assert got[0].n_tokens == 1 and math.isfinite(got[0].score)


def test_state_is_carried_across_windows_and_not_across_texts():
    rng = np.random.default_rng(3)
    weights = gru.new_weights(12, np.full(4, 0.25), np.full((2, 3), 1 / 3))
    for name in ("class", "word"):
        weights[name] = rng.normal(size=weights[name].shape).astype(np.float32)
    weights["input"] *= 20
    sizes = np.array([100, 3, 1, 77])
    tokens = rng.integers(0, 12, sizes.sum())
    kind, word = rng.integers(0, 4, len(tokens)), rng.integers(0, 3, len(tokens))
    whole = gru.text_scores(weights, tokens, sizes, kind, word, 0)
    at = np.append(0, np.cumsum(sizes))
    for a, b in zip(at[:-1], at[1:]):
        alone = gru.text_scores(weights, tokens[a:b], np.array([b - a]), kind[a:b], word[a:b], 0)
        assert np.allclose(alone, whole[a:b], atol=1e-4)
    changed = tokens.copy()
    changed[30] = (changed[30] + 1) % 12
    moved = gru.text_scores(weights, changed, sizes, kind, word, 0) != whole
    assert moved[32:40].any() and not moved[:31].any() and not moved[100:].any()


def test_network_trains_on_every_text(spark):
    # Made up for the test: each text has a word of its own, late enough for errors to reach it.
    docs = documents(spark, [(n, "a b " * 40 + f"own{n} a b") for n in range(60)])
    vocabulary = language_model.build_vocabulary(language_model.count_words(docs.select("text")))
    encoded = language_model.encode(docs, vocabulary)
    learned = language_model.train_network(encoded, vocabulary)["input"]
    moved = np.any(learned != vocabulary.new_network()["input"], axis=1)
    assert all(moved[vocabulary.number[b"own%d" % n]] for n in range(60))


def test_scores_beat_word_frequencies_for_any_layout_of_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COPY_WORDS", 30_000)
    monkeypatch.setattr(language_model, "AVERAGED", 2)
    rng = random.Random(4)
    def text():
        at = rng.randrange(40)
        return " ".join(f"w{(at := (at * 3 + rng.randrange(2)) % 40)}" for _ in range(300))
    docs = documents(spark, [(n, text()) for n in range(400)])
    one, many = (language_model.score_documents(docs.repartition(n)).orderBy("doc_id").toPandas()
                 for n in (1, 7))
    held = one[one.held_out]
    assert held.score.sum() > 0.9 * held.base_score.sum()
    assert np.allclose(one.score, many.score, rtol=1e-3)


def test_frequent_words_come_in_whole_groups_of_like_counts(spark):
    counts = spark.createDataFrame([(f"{n:03}".encode(), 1 + 1000 // (n + 1)) for n in range(300)],
                                   "word binary, n bigint")
    def taken(most, least):
        return [r.n for r in language_model.frequent_words(counts, most, least).collect()]
    every = sorted((r.n for r in counts.collect()), reverse=True)
    assert taken(1000, 10) == every
    some = taken(100, 10)
    assert 10 <= len(some) <= 100 and some == every[:len(some)]
    assert taken(290, 280) == every[:280]


def plain_score(weights, tokens, kind, word):
    """Log-chance of each token of one text, worked out token by token from the definition."""
    w = {k: v.astype(np.float64) for k, v in weights.items()}
    state, scores = np.zeros(gru.HIDDEN), []
    for before, k, n in zip([0, *tokens], kind, word):
        given, turned = np.split(w["input"][before], 3), np.split(state @ w["state"], 3)
        keep, reset = (1 / (1 + np.exp(-given[g] - turned[g])) for g in (0, 1))
        state = keep * state + (1 - keep) * np.tanh(given[2] + reset * turned[2])
        logits = [(state @ w["class"] + w["class_bias"], k)]
        if k < len(w["word"]):
            logits.append((w["word"][k] @ state + w["word_bias"][k], n))
        scores.append(sum(x[own] - np.logaddexp.reduce(x) for x, own in logits))
    return np.array(scores)


@pytest.mark.parametrize("size", [1, 40])
def test_scores_and_training_follow_the_definition(size):
    rng = np.random.default_rng(5)
    weights = gru.new_weights(12, np.full(4, 0.25), np.full((2, 3), 1 / 3))
    for name in weights:
        weights[name] = rng.normal(size=weights[name].shape).astype(np.float32) * 0.3
    # Outputs so large that they can't be raised as they are.
    weights["class"] *= size
    weights["word"] *= size
    tokens, kind, word = (rng.integers(0, n, 30) for n in (12, 4, 3))
    given = (tokens, np.array([30]), kind, word, 0)
    told = plain_score(weights, tokens, kind, word)
    assert np.allclose(gru.text_scores(weights, *given), told, rtol=1e-4, atol=1e-3)
    if size == 1:
        # The first training step leaves the squared slope of the mean score in the memory.
        memory: dict = {}
        gru.train({k: v.copy() for k, v in weights.items()}, *given, memory)
        for name, values in weights.items():
            at = tuple(rng.integers(0, n) for n in values.shape)
            if name == "input":
                at = int(tokens[3]), at[1]
            up, down = ({k: v.astype(np.float64) for k, v in weights.items()} for _ in range(2))
            up[name][at] += 1e-5
            down[name][at] -= 1e-5
            slope = (plain_score(up, tokens, kind, word).mean()
                     - plain_score(down, tokens, kind, word).mean()) / 2e-5
            assert math.sqrt(memory[name][at] - 1e-6 + 1e-12) == pytest.approx(abs(slope), abs=2e-4)


def test_each_distinct_word_of_many_texts_comes_once():
    texts = ["b a B", None, "", " \t", " a\x0b\x0cÉ\n", "x\x1cy z a"]
    distinct, places, sizes = language_model.words(pa.array(texts))
    end = language_model.END
    assert len(distinct) == len(set(distinct)) == 5
    assert [distinct[n] for n in places] == [
        b"b", b"a", b"b", end, end, end, end, b"a", "É".encode(), end,
        "x\x1cy z".encode(), b"a", end]
    assert sizes.tolist() == [4, 1, 1, 1, 3, 3]
