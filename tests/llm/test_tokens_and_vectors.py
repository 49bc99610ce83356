"""Token files, archives and vectors: exact round trips and brute force, on small rows made up for the tests."""
import gzip
import hashlib
import os

import numpy as np
import pytest

from eventlens.llm import byte_bpe, embeddings, token_counts, token_files, warc

TEXTS = [None, "", " ", "a  b", "a \n", "x\n\n\ny", "wait...", "3.14, ok", "he's here, it's.", "\0", "naïve “q”. x", "<|endoftext|>",
         "word " * 3000, "z" * 5000, "many words, and some more.\nNew line " * 200]


def _ranks(name):
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_chunked_encoding_equals_encoding_at_once(spark):
    ranks = _ranks("byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, "again")], "doc_id long, text string")
    encoded = byte_bpe.encode_documents(docs, ranks, step=300, overlap=60)
    found = encoded.select("doc_id", "ids", byte_bpe.decode_ids(encoded, ranks).alias("decoded")).collect()
    once = byte_bpe._encoding(ranks)
    expected = [(k, t or "") for k, t in enumerate(TEXTS)] + [(0, "again")]
    assert sorted((r.doc_id, bytes(r.decoded)) for r in found) == sorted((k, t.encode()) for k, t in expected)
    assert sorted((r.doc_id, bytes(r.ids)) for r in found) == sorted(
        (k, np.array(once.encode_ordinary(t), "<u4").tobytes()) for k, t in expected)


def test_token_table_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(100 - k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    with open(path, encoding="utf-8") as f:
        token_files.write_token_table(docs, scratch_dir + "/tokens", f.read(), 2)
    rows = sorted(token_files.read_token_table(spark, scratch_dir + "/tokens").collect())
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, (k, text) in zip(rows, sorted((100 - k, t or "") for k, t in enumerate(TEXTS)), strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (row.id, row.start, row.n_tokens, row.ids) == (k, start, len(ids), ids)
        start += len(ids)


def test_token_counts_across_blocks(spark, scratch_dir):
    lengths = [0, 3, 0, 25, 1, 7]
    ids = np.concatenate([np.append(np.arange(n) + 10, 9) for n in lengths] + [np.array([11, 12])]).astype("<u4")
    for name, content in (("a", ids), ("b", ids[:1]), ("empty", ids[:0])):
        content.tofile(f"{scratch_dir}/{name}")
    for block in (1, 4, 1000):
        found = token_counts.count_tokens(spark, "file://" + scratch_dir, 9, block_ids=block).orderBy("path", "document").collect()
        assert [r.n_tokens for r in found] == [*lengths, 2, 0]
        assert [r.start for r in found][:4] == [0, 1, 5, 6]


def test_flat_files_hold_the_documents_ids(spark, scratch_dir):
    lengths = [0, 5, 70]
    docs = spark.createDataFrame([(np.arange(n, dtype="<u4") + 300).tobytes() for n in lengths], "binary").toDF("ids")
    for dtype in ("<u2", "<u4"):
        token_counts.write_flat_tokens(docs.coalesce(1), f"{scratch_dir}/{dtype[1:]}", 50256, dtype=dtype)
        found = token_counts.count_tokens(spark, f"file://{scratch_dir}/{dtype[1:]}", 50256, dtype)
        assert sorted(r.n_tokens for r in found.collect()) == lengths


def test_captures_round_trip(spark, scratch_dir):
    html = {1: None, 2: "", 3: "é" * 80, 4: "é" * 80, 5: "short", 6: "short", 7: "a\r\n\r\nWARC/1.0\r\n" * 20}
    pages = spark.createDataFrame([(k, None if k == 5 else f"http://x/{k}\n", h) for k, h in html.items()],
                                  "page_id long, url string, html string")
    warc.write_captures(pages, scratch_dir + "/warc", "2026-01-01T00:00:00Z", records_per_file=4)
    found = {int(r.capture_id.rsplit(":")[-1]): r for r in warc.read_captures(spark, scratch_dir + "/warc").collect()}
    assert set(found) == set(html)
    for k, h in html.items():
        payload, r = (h or "").encode(), found[k]
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.response.type == ("revisit" if k == 4 else "response") and r.request and r.metadata
        assert bytes(r.response.payload) == (b"" if k == 4 else payload)
    assert found[4].response.refers_to == found[3].response.record_id


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(2)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    base = unit(rng.standard_normal((1200, 64)))
    away = unit(rng.standard_normal((1200, 64)))
    near = 0.92 * base + 0.4 * away  # a cosine of about 0.92
    hot = unit(base[:1] + 0.02 * rng.standard_normal((300, 64)))
    vectors = np.vstack([base, near, hot, base[:3], 2 * base[5:6]])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 64), (9003, [float("nan")] * 64), (9004, [1.0, None]), (9005, [1.0])]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    u = unit(vectors)
    links = (u @ u.T >= 0.9).sum(axis=1) - 1
    mine = np.array([found[k].n_links for k in range(len(vectors))])
    assert (mine <= links).all() and mine.sum() >= 0.9 * links.sum()
    assert mine[1200:2400].sum() >= 0.9 * links[1200:2400].sum()
    assert all(found[k].n_links == 0 and found[k].kept and found[k].component_id == k for k, _ in odd)
    assert found[2400].component_id == 0 and not found[2400].kept


def test_no_vectors(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_are_read_packed_or_plain_and_cut_anywhere(spark, scratch_dir):
    # Made-up pages that hold what a record begins with, also in their address, at their ends and many times over.
    mark = "WARC/1.0\r\n"
    html = {1: mark, 2: mark * 300, 3: f"a\r\n\r\n{mark}WARC-Type: response\r\n\r\n", 4: "WARC/1.", 5: "", 6: "é" * 200 + mark}
    pages = spark.createDataFrame([(k, f"http://x/WARC/1.{k}", h) for k, h in html.items()], "page_id long, url string, html string")
    packed, plain = scratch_dir + "/packed", scratch_dir + "/plain"
    warc.write_captures(pages.coalesce(1), packed, "2026-01-01T00:00:00Z")
    os.mkdir(plain)
    archives = [n for n in os.listdir(packed) if n.endswith(".gz")]
    for name in archives:
        with gzip.open(f"{packed}/{name}") as source, open(f"{plain}/{name[:-3]}.warc", "wb") as target:
            target.write(source.read())
    for folder in (packed, plain):
        found = {int(r.capture_id.rsplit(":")[-1]): r for r in warc.read_captures(spark, folder).collect()}
        assert {k: bytes(r.response.payload).decode() for k, r in found.items()} == html
        assert all(r.response.target_uri == f"http://x/WARC/1.{k}" and r.request and r.metadata for k, r in found.items())

    with gzip.open(f"{packed}/{archives[0]}") as source, gzip.open(f"{plain}/cut.warc.gz", "wb") as target:
        target.write(source.read()[:-300])
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_captures(spark, plain).collect()
