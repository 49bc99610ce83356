"""Text operators against brute force, on small rows made up for the tests."""
import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from eventlens.llm import decontamination, language, near_duplicates, sharding, toxicity

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ne", "so", "ta") for c in ("l", "m", "r", "x", "")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_join_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "?!", "short text", "Short, text!", _text(rng, 3000)]
    for _ in range(12):
        base = _text(rng, 80).split()
        texts += [" ".join(base)] * 2
        for edits in (1, 1, 2, 3, 6):
            near = list(base)
            for k in rng.sample(range(80), edits):
                near[k] = "changed"
            texts.append(" ".join(near))
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_links int")
    found = {r.doc_id: r for r in near_duplicates.ngram_jaccard_join(docs).collect()}
    sets = [_grams(t) for t in texts]
    links = {a: {b for b in range(len(texts)) if a != b and sets[a] and sets[b]
                 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in range(len(texts))}
    assert {k: r.n_links for k, r in found.items()} == {k: len(v) for k, v in links.items()}
    for a, others in links.items():
        assert all(found[a].group_id == found[b].group_id for b in others)
        assert found[a].group_id <= found[a].class_id <= a


def test_banding_reaches_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 128


def test_join_of_an_empty_table(spark):
    assert near_duplicates.ngram_jaccard_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_language_of_whole_texts(spark):
    rows = [("the cat and the dog of the house with this thing", "en"), ("der hund und die katze in dem haus nicht", "de")]
    profiles = language.learn_profiles(spark.createDataFrame(rows * 3 + [(None, "en"), ("x", None)], "text string, lang string"))
    texts = ["the house and this dog", "die katze und der hund", None, "123 !", "THE THING " * 200_000,
             "\U0001f600 \U0001d7ce 12", "\U00020000"]  # an emoji and a digit, then a rare letter
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, lang_pred string")
    found = language.identify_language(docs, profiles).collect()
    assert [r.lang_pred for r in found] [:6] == ["en", "de", "und", "und", "en", "und"]
    assert found[6].lang_pred != "und"
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_pieces_of_a_long_text_count_like_the_whole(monkeypatch):
    text = "Ein langer Text, with some words. " * 30
    whole = language.count_ngrams(text)
    monkeypatch.setattr(language, "PIECE", 37)
    assert all((a == b).all() for a, b in zip(whole, language.count_ngrams(text)))


@pytest.mark.parametrize("rows", [
    [(k, 10 + k % 90) for k in range(3000)],
    [(7, 50)] * 1500 + [(k, 50) for k in range(1500)] + [(None, None)],
    [],
])
def test_shards_are_even_and_slots_have_no_gaps(spark, rows):
    found = sharding.assign_shards(spark.createDataFrame(rows, "id long, size long"), 4, "id", "size").collect()
    assert len(found) == len(rows)
    held = [[r for r in found if r.shard == s] for s in range(4)]
    assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held)
    if rows:
        sizes = [sum(r["size"] or 0 for r in h) for h in held]
        assert max(sizes) - min(sizes) < 0.05 * sum(sizes)


def test_pairs_decide_where_single_terms_do_not():
    rng = np.random.default_rng(3)
    kinds = rng.integers(0, 4, 3000)
    pairs = np.array([(1, 2), (3, 4), (1, 4), (3, 2)], np.int32)[kinds]
    docs = [np.unique(np.append(p, rng.integers(10, 40, 3)).astype(np.int32)) for p in pairs]
    machine = toxicity.fit_machine(docs[:2500], (kinds < 2)[:2500], 0.5, factor_rate=3.0, decay=0.0, epochs=30)
    right = [(machine.score(d) >= 0.5) == (k < 2) for d, k in zip(docs[2500:], kinds[2500:])]
    assert np.mean(right) > 0.95


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    none = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    one = toxicity.learn_toxicity(docs, spark.createDataFrame([(3, 1), (2, None)], "doc_id long, toxic int"))
    for machine in (none, one):
        scores = [r[0] for r in docs.select(toxicity.toxicity_score(docs, machine)).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_replaced_words_do_not_hide_a_passage(spark):
    rng = random.Random(5)
    item = [f"word{k}" for k in range(20)]
    changed = list(item)
    changed[6] = changed[13] = "other"
    texts = {1: _text(rng, 50) + " " + " ".join(item) + " " + _text(rng, 9), 2: " ".join(changed), 3: " ".join(item[:8]),
             4: _text(rng, 300), 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2}
    assert (found[1].doc_word, found[1].item_word, found[1].n_words, found[1].n_equal) == (50, 0, 20, 20)
    assert found[2].n_equal == 18


def test_rewritten_words_between_two_copied_parts_hide_neither(spark):
    texts, items = [], []
    for k, (before, changed, after) in enumerate([(14, 8, 14), (20, 9, 12)]):
        item = [f"word{k}x{n}" for n in range(before + changed + after)]
        items.append((k, " ".join(item)))
        texts.append((k, " ".join(item[:before] + ["other"] * changed + item[before + changed:])))
    found = decontamination.find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                                    spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.item_word, r.n_words, r.n_equal) for r in found.collect()} == {
        (0, 0, 0, 14, 14), (1, 1, 0, 20, 20)}


def test_a_passage_is_found_whichever_words_were_replaced(spark):
    texts, items, equal = [], [], {}
    for length, replaced in ((12, 2), (14, 2), (15, 3)):
        item = [f"word{length}x{n}" for n in range(length)]
        items.append((length, " ".join(item)))
        # Twelve words must begin and end with equal ones to count as twelve.
        inner = range(1, 11) if length == 12 else range(length)
        for places in itertools.combinations(inner, replaced):
            text = ["other" if n in places else word for n, word in enumerate(item)]
            equal[len(texts), length] = length - replaced
            texts.append((len(texts), "before it " * (len(texts) % 90) + " ".join(text) + " and after"))
    found = decontamination.find_benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                                    spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.n_equal for r in found.collect()} == equal


def test_short_items_are_found_where_copied_whole(spark):
    items = {n: [f"word{n}x{k}" for k in range(n)] for n in range(1, 10)}
    texts = [(n, "Before, " + " ".join(item) + "?") for n, item in items.items()]
    texts += [(10 * n, " ".join(item[:-1] + ["other"])) for n, item in items.items()]
    for shortest in (5, 1):
        found = decontamination.find_benchmark_passages(
            spark.createDataFrame(texts, "doc_id long, text string"),
            spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string"),
            shortest_item=shortest)
        assert {(r.doc_id, r.item_id, r.doc_word, r.n_equal) for r in found.collect()} == {
            (n, n, 1, n) for n in range(shortest, 10)}


def test_language_stage_keeps_what_is_close_to_a_language(spark):
    english = ("the quick brown fox jumps over the lazy dog while seven wizards quietly mix strange potions for a king "
               "who has never been seen outside of his dark castle because every visitor brings him news about war and "
               "people from distant villages ask whether their harvest could be saved before winter comes again")
    # Made up for the test: a script that was not learned, and letters in no order.
    odd = {100: "καλημέρα σας τι κάνετε σήμερα το πρωί", 101: "zqxjkvzzqxwvkjqzxvqjkzxqvwzkqjxvzqkx", 102: "12 34 !", 103: None,
           104: "ok", 105: "people ask about the castle and the king", 106: "ναι", 107: "\U0001f600 12"}
    def kept(lang):
        rows = [(k, english, lang) for k in range(10)] + [(k, t, None) for k, t in odd.items()]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        return {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} - set(range(10))
    assert kept("en") == {104, 105}
    assert kept(None) == {100, 101, 104, 105, 106}
