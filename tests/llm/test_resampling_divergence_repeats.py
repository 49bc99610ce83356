"""Resampling, source divergence and repeated passages against plain versions of the same rules."""
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from eventlens.llm import repeated_passages, resampling
from eventlens.llm.divergence import source_divergence
from eventlens.llm.repeated_passages import remove_repeated_passages
from eventlens.llm.resampling import resample_towards
from eventlens.llm.suffix_automaton import match_lengths

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(n=60, seed=1):
    """Invented texts with odd separators, letters beyond ASCII, copies, a null and an empty one."""
    draw = random.Random(seed)
    words = ["Alpha", "beta", "GAMMA", "Été", "x1", "İx", "\U0001f600", "7", "delta", "中文"]
    texts = [draw.choice([" ", "-", ", ", "\n", "_"]).join(draw.choices(words, k=draw.randint(0, 50)))
             for _ in range(n)]
    return texts + texts[:5] + [None, "", "...", texts[0]]


def documents(spark, texts):
    # The extra columns clash with names that the operators use inside.
    rows = [(k if k != 7 else None, t, ["en", "de", None][k % 3], f"s{k % 4}" if k % 7 else None, "x", 0)
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, runs string, rank int")


def plain_resampling(docs, target, percent, longest, buckets, min_words, seed):
    def places(text):
        words = WORD.findall(lower_ascii(text))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    own, wanted = [(i, *places(t)) for i, t in docs], [places(t)[1] for t in target]
    s, t = Counter(b for _, _, x in own for b in x), Counter(b for x in wanted for b in x)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in s}
    out = []
    for doc_id, n, runs in own:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        out.append([doc_id, len(runs), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n])
    eligible = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100]):
        row[4] = rank + 1
    return Counter(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("longest, block", [(1, 1 << 20), (3, 1 << 20), (3, 16)])
def test_resampling_equals_plain_version(spark, monkeypatch, longest, block):
    texts, target = made_up_texts(), ["alpha beta x1", "中文 delta", None]
    docs = documents(spark, texts)
    monkeypatch.setattr(resampling, "BLOCK", block)
    if block == 16:  # long texts are read in blocks; a run of words may span several
        for text in filter(None, texts):
            got = resampling.run_buckets(text, longest, resampling._Spans(), resampling._Buckets(97))
            words = WORD.findall(lower_ascii(text))
            runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
            assert (got[0], Counter(got[1])) == (len(words), Counter(zlib.crc32(r.encode()) % 97 for r in runs))
        return
    got = resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest=longest,
                           buckets=97, min_words=10, seed=5)
    want = plain_resampling([(r.doc_id, r.text) for r in docs.collect()], target, 30, longest, 97, 10, 5)
    assert Counter(map(tuple, got.collect())) == want


def plain_divergence(rows, min_docs, top_terms):
    uses, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [lower_ascii(t) for t in TERM.findall(text or "")]
        sources[lang or ""].add(source or "")
        uses[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        shares = lambda c: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        own = {s: shares(uses[lang, s]) for s in names}
        whole = shares(sum((uses[lang, s] for s in names), Counter()))
        surprise = lambda p, q: (p - q) ** 2 // q
        for s in names:
            pairs = [(sum(surprise(own[s][t], own[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(surprise(own[s][t], whole[t]), t) for t in kept if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found)
                        if part == "pair" or k < top_terms]
    return Counter(out)


@pytest.mark.parametrize("min_docs", [1, 3, 1000])
def test_divergence_equals_plain_version(spark, min_docs):
    docs = documents(spark, made_up_texts(seed=2))
    got = source_divergence(docs, min_docs=min_docs, top_terms=4)
    want = plain_divergence([(r.text, r.lang, r.source) for r in docs.collect()], min_docs, 4)
    assert Counter(map(tuple, got.collect())) == want


def plain_removal(docs, size):
    words = [(i, re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    starts = Counter(tuple(w[k:k + size]) for _, w in words for k in range(len(w) - size + 1))
    out = []
    for doc_id, w in words:
        gone = {j for k in range(len(w) - size + 1) if starts[tuple(w[k:k + size])] > 1 for j in range(k, k + size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return Counter(out)


def test_match_lengths_equal_plain_version():
    draw = random.Random(5)
    for _ in range(300):
        sequences = [draw.choices(range(draw.choice([1, 2, 5])), k=draw.randint(0, 12)) for _ in range(draw.randint(0, 5))]
        runs = Counter(tuple(s[a:b]) for s in sequences for a in range(len(s)) for b in range(a + 1, len(s) + 1))
        longest = lambda s, end: max((end - a for a in range(end) if runs[tuple(s[a:end])] > 1), default=0)
        assert match_lengths(sequences) == [[longest(s, end) for end in range(1, len(s) + 1)] for s in sequences]


@pytest.mark.parametrize("in_automata", [1000, 2])
@pytest.mark.parametrize("size", [1, 4, 9])
def test_repeated_passages_equal_plain_version(spark, size, in_automata, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", in_automata)
    draw = random.Random(size)
    text = lambda n, words="abcdefghijklmnopqrstuvwxyz": " ".join(draw.choices(words, k=n))
    passage = text(12)
    texts = [text(draw.randint(0, 40)) + draw.choice([" ", "\t"]) + passage[draw.randint(0, 3) * 2:] + " " + text(9)
             for _ in range(40)]
    # One word over and over, a short period, words beyond ASCII with a no-break space, copies.
    texts += ["a " * 50, "a b c " * 12, "été x " * 6, text(30, "ab"), None, "", " \n", texts[0], texts[0]]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.limit(2))
    got = remove_repeated_passages(docs, min_words=size)
    assert Counter(map(tuple, got.collect())) == plain_removal([(r.doc_id, r.text) for r in docs.collect()], size)


def test_windows_around_a_common_line_meet_few_others(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 20)
    hashed = []
    monkeypatch.setattr(repeated_passages, "materialise", lambda spark, df, job, part: (
        hashed.append(df.count()) if part == "windows" else None, df.localCheckpoint())[1])
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    line = text(5)
    texts = [f"{text(15)} {line} {text(15)}" for _ in range(200)]
    texts.append(text(3) + texts[0][6:-6] + text(3))
    docs = documents(spark, texts)
    got = remove_repeated_passages(docs, min_words=12)
    assert Counter(map(tuple, got.collect())) == plain_removal([(r.doc_id, r.text) for r in docs.collect()], 12)
    assert hashed == [0]


def test_empty_tables(spark):
    none = documents(spark, []).where("false")
    assert resample_towards(none, none, 10).count() == 0
    assert source_divergence(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
