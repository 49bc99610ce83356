"""Every column of the corpus jobs against plain Python, on a small data folder made up for the test."""

import hashlib
import itertools
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from eventlens.llm import jobs, language, toxicity

WORDS = {"en": "the king asked about his old castle and people came with news of war".split(),
         "de": "der hund und die katze sind nicht in dem haus bei den leuten".split()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, path = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    docs = []
    for k in range(120):
        lang = draw.choice(["en", "de"])
        text = " ".join(draw.choices(WORDS[lang], k=draw.randint(1, 60))) + (" rude word" if k % 3 == 0 else "")
        docs.append((k, text, lang if k % 5 else None, "s"))
    docs += [(200, None, "en", "s"), (201, "", None, None), (202, "\U0001f600 12", "en", "s"), (203, docs[0][1], None, "s")]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string"),
              "labels": ([(k, 1, int(k % 3 == 0)) for k in range(0, 120, 2)] + [(200, None, None)],
                         "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, "a made up question about how many moons the planet has in this year")], "item_id long, text string"),
              "pages": ([(k, f"http://x/{k}", h) for k, h in enumerate([None, "", "é" * 60, "short", "short", "é" * 60])],
                        "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path, docs


def _held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def _ranked(texts):
    """The 300 most frequent n-grams of one to three letters, blanks at the edges of words."""
    counts = Counter()
    for text in texts:
        letters = [ord(c) if c.isalpha() else 0 for c in f" {(text or '').lower()} "]
        for k in range(1, len(letters)):
            one, two, three = letters[k:k + 1], letters[k - 1:k + 1], letters[k - 1:k + 2]
            counts.update(tuple(g) for g, kept in ((one, one[0]), (two, any(two)), (three, one[0])) if kept)
    return [g for g, _ in sorted(counts.items(), key=lambda x: (-x[1], len(x[0]), x[0]))[:300]]


def test_languages_by_plain_out_of_place_distance(spark, folder):
    path, docs = folder
    profiles = {lang: {g: k for k, g in enumerate(_ranked(d[1] for d in docs if d[2] == lang and not _held_out(d[0])))}
                for lang in ("de", "en")}
    found = {r.doc_id: r for r in jobs.document_languages(spark, path).collect()}
    assert len(found) == len(docs)
    for doc_id, text, _, _ in docs:
        own = _ranked([text])
        apart = {lang: sum(abs(p[g] - k) if g in p else 300 for k, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(apart, key=lambda lang: (apart[lang], lang)) if own else "und"
        r = found[doc_id]
        assert (r.held_out, r.lang_pred) == (_held_out(doc_id), best)
        assert r.score == pytest.approx(1 - apart[best] / (300 * len(own)) if own else 0)


def test_shards(spark, folder):
    path, docs = folder
    found = {r.doc_id: r for r in jobs.document_shards(spark, path).collect()}
    for doc_id, text, _, _ in docs:
        r, content = found[doc_id], (text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(content) + 1, crc32(content), "bytes", None)
    for shard in range(8):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_toxicity_adds_up_single_terms_and_pairs(spark, folder):
    path, docs = folder
    found = {r.doc_id: r for r in jobs.document_toxicity(spark, path).collect()}
    machine = toxicity.learn_toxicity(spark.read.parquet(f"{path}/documents.parquet"),
                                      spark.read.parquet(f"{path}/labels.parquet").where(~jobs.held_out()))
    place = {t: k for k, t in enumerate(machine.terms)}
    for (doc_id, *_), terms in zip(docs, toxicity.hashed_terms([d[1] for d in docs])):
        known = [place[t] for t in terms if t in place]
        z = machine.bias + sum(machine.weights[k] * toxicity.PRESENT for k in known) + sum(
            machine.factors[a] @ machine.factors[b] * toxicity.PRESENT ** 2 for a, b in itertools.combinations(known, 2))
        r = found[doc_id]
        assert r.score == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-9)
        assert (r.held_out, r.predicted) == (_held_out(doc_id), int(r.score >= 0.5))


def test_captures(spark, folder):
    payloads = [b"", b"", "é".encode() * 60, b"short", b"short", "é".encode() * 60]
    want = {(k, len(p), hashlib.sha256(p).hexdigest(), "revisit" if k == 5 else "response", 2 if k == 5 else None)
            for k, p in enumerate(payloads)}
    assert {tuple(r) for r in jobs.page_captures(spark, folder[0]).collect()} == want


def test_token_ids(spark, folder):
    from tokenizers import Tokenizer

    from eventlens.llm import byte_bpe

    path, docs = folder
    files = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{files}/byte_bpe_50k.json")
    once = byte_bpe._encoding(byte_bpe.read_ranks(f"{files}/byte_bpe_multi_50k.tiktoken"))
    table, start = {r.doc_id: r for r in jobs.document_token_table(spark, path).collect()}, 0
    round_trip = {r.doc_id: r for r in jobs.document_bpe_round_trip(spark, path).collect()}
    for doc_id, text, _, _ in sorted(docs, key=lambda d: d[0]):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        r = table[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
        ids, r = np.array(once.encode_ordinary(text or ""), "<u4"), round_trip[doc_id]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_pipeline_stages(spark, folder):
    path, docs = folder
    table = spark.read.parquet(f"{path}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    assert ids(table) - ids(stages["language"](spark, table, path)) == {200, 201, 202}
    scored = {r.doc_id for r in jobs.document_toxicity(spark, path).where("predicted = 1").collect()}
    assert ids(table) - ids(stages["toxicity"](spark, table, path)) == scored != set()
    assert 203 in ids(table) - ids(stages["near duplicates"](spark, table, path))
    question = spark.read.parquet(f"{path}/benchmark.parquet").first().text
    leaked = spark.createDataFrame([(1, "before " + question), (2, "clean words only")], "doc_id long, text string")
    assert ids(stages["benchmark passages"](spark, leaked, path)) == {2}
    assert ids(stages["token ids"](spark, table, path)) == ids(table)
    assert ids(corpus_pipeline.run(spark, path)) < ids(table)
