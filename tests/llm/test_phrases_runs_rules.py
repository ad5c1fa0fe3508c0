"""Phrase mining, periodic runs and tokeniser fertility against brute-force versions.

All texts are made up for the tests.
"""

import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from shoal.llm import collocations, fertility, periodic_runs, pseudonyms, quality, quotient_filter

SCHEMA = "doc_id long, text string, lang string, n long, runs string, kept string, band string, phrase string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = ["New", "new", "York", "the", "of", "Äpfel", "river", "\x00odd", "東京", "x"]
    texts = [None, "", " \t\n", "a", "a.b,c", "new york." * 9, "New\x0bYork! new\tyork", "ha " * 400,
             " ".join(r.choice(words) for _ in range(30_000)), " ".join(f"w{i % 700}" for i in range(2100))]
    for _ in range(120):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", ", ", ".\n", "\r"]) for _ in range(r.randrange(60)))
        texts.append(text * r.choice([1, 1, 1, 2, 3, 5]))
    texts += texts[-20:] + ["york the river of new " * 8] * 30
    return [(r.choice([k, 7, None]) if k % 9 == 0 else k, t, r.choice(["en", "en", "de", None, "und"]), 1, "?", "?", "?", "?")
            for k, t in enumerate(texts)]


def phrases(rows, min_count, percent, top):
    """Counts of all phrases in dictionaries, then the rules one by one."""
    found, size = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(w)
            found[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in found.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = {p[i:i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * f[p] >= percent * f[p[i:i + k]]}
        ranked = []
        for p in frequent:
            if p not in inside:
                score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, size[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])}
    return out


@pytest.mark.parametrize("chunk_bytes, range_keys", [(8 << 20, 1 << 22), (2000, 500)])  # the second makes many chunks and ranges
def test_phrases(spark, rows, monkeypatch, chunk_bytes, range_keys):
    monkeypatch.setattr(collocations, "RANGE_KEYS", range_keys)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {tuple(r) for r in collocations.mine_phrases(docs, 5, 80, 40).collect()}
    assert got == phrases(rows, 5, 80, 40)


def test_phrases_of_nothing(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collocations.mine_phrases(docs.limit(0)).count() == 0
    assert collocations.mine_phrases(docs.filter("text is null or text = 'a'")).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 7, 33, 63, 64])
def test_filters_are_lossless(bits):
    r = np.random.default_rng(bits)
    keys = r.integers(0, 1 << bits, 3000, np.uint64, endpoint=False) if bits < 64 else r.integers(0, (1 << 64) - 1, 3000, np.uint64)
    permuted = quotient_filter.permute(keys, bits)
    assert (quotient_filter.restore(permuted, bits) == keys).all() and int(permuted.max()).bit_length() <= bits
    once, n = quotient_filter.counted(permuted)
    back, m = quotient_filter.unpack(quotient_filter.pack(once, n * 1000, bits), bits)
    assert (back == once).all() and (m == n * 1000).all()
    assert dict(zip(quotient_filter.restore(back, bits).tolist(), n.tolist(), strict=True)) == Counter(keys.tolist())


def runs(w):
    """Every period tried at every place."""
    out = {}
    for q in range(1, len(w) // 3 + 1):
        same = [a == b for a, b in zip(w, w[q:])] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                if i + q - start >= max(24, 3 * q) and i > start:
                    out.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in out.items())


def test_runs_of_random_sequences():
    r = random.Random(4)
    for _ in range(400):
        w = []
        while len(w) < r.choice([5, 30, 200]):
            w += r.choice([[r.randrange(3) for _ in range(r.randrange(30))], [r.randrange(2)] * r.randrange(60), w[-r.randrange(1, 50):],
                           [r.randrange(3) for _ in range(r.randrange(1, 40))] * r.randrange(1, 6)])
        assert periodic_runs.find_runs(np.array(w, np.int64), len(w)) == runs(w)


def test_marked_runs(spark, rows):
    rows = [r for r in rows if len(r[1] or "") < 10_000]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    marked = periodic_runs.mark_periodic_runs(docs)
    got = Counter((r["doc_id"], r["text"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in marked.collect())
    want, best = Counter(), Counter()
    for d, text, *_ in rows:
        w = WORD.findall(text or "")
        found = runs(w)
        drop = {i for s, n, q in found for i in range(s + q, s + n)}
        want[d, text, tuple(found), " ".join(x for i, x in enumerate(w) if i not in drop)] += 1
        top = min(found, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        best[d, len(found), *top, top[0] if top[0] is None else 1000 * top[1] // top[2]] += 1
    assert got == want
    assert Counter(tuple(r)[:6] for r in periodic_runs.summarise_runs(marked).collect()) == best
    assert periodic_runs.mark_periodic_runs(docs.limit(0)).count() == 0


def test_fertility_counts(spark, rows):
    got = Counter(tuple(r) for r in fertility.measure_documents(spark.createDataFrame(rows, SCHEMA).repartition(2)).select(
        "doc_id", "text", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect())
    want = Counter()
    for d, text, *_ in rows:
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = Counter(windows)
        covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
        want[d, text, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want


def test_fertility_finds_what_is_not_prose(spark):
    """Digits in hexadecimal and characters outside the vocabulary go; prose and rare languages stay."""
    r = random.Random(8)
    words = "the quick brown fox jumps over lazy dogs while seven kind wizards read old books about distant rivers".split()
    prose = [(k, " ".join(r.choices(words, k=60)), "en") for k in range(300)]
    odd = [(1000, " ".join(f"{r.getrandbits(64):x}" for _ in range(12)) + " a" * 12, "en"),
           (1001, " ".join("".join(chr(0x13000 + r.randrange(900)) for _ in range(3)) for _ in range(30)), "en")]
    rare = [(2000, " ".join("".join(chr(0x13000 + r.randrange(900)) for _ in range(3)) for _ in range(30)), None), (2001, None, None)]
    docs = spark.createDataFrame(prose + odd + rare, "doc_id long, text string, lang string")
    measured = fertility.measure_documents(docs)
    kept = {x["doc_id"]: x["kept"] for x in fertility.judge_documents(measured, fertility.rejection_bands(measured, 20)).collect()}
    assert {d for d, k in kept.items() if not k} == {1000, 1001, 2001}
    assert {x["doc_id"]: x["band"] for x in measured.filter("lang is null").collect()} == {2000: "EGYPTIAN", 2001: ""}
    assert measured.limit(0).count() == 0


FRESH = """
import sys
sys.path.insert(0, sys.argv[1])  # this process only, not the workers
from pyspark.sql import SparkSession
from shoal.llm import collocations, decontamination, fertility, language_id, language_model, quality, simhash, substring_dedup

for query in (quality.document_quality, collocations.common_phrases, fertility.fertile_documents, language_id.predicted_languages,
              language_model.language_model_scores, decontamination.contaminated_documents, simhash.near_duplicate_components,
              substring_dedup.repeated_strings_dropped):
    spark = SparkSession.builder.master("local[2]").config(map={
        "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": sys.argv[3]}).getOrCreate()
    query(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    spark.stop()
print("done")
"""


def test_workers_get_the_package(data_dir, tmp_path):
    """Each query alone in a new session, started from another folder."""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(collocations.__file__))
    got = subprocess.run([sys.executable, "-c", FRESH, os.path.dirname(root), f"{data_dir}/sf0.001", str(tmp_path)],
                         cwd=tmp_path, env=env, capture_output=True, text=True)
    assert got.stdout.strip().endswith("done"), got.stderr[-3000:]


def test_pseudonyms_of_long_texts(spark):
    """Many labels behind an at sign, and a long table of numbers."""
    r = random.Random(6)
    numbers = "\n".join(" ".join(str(r.randrange(10**6)) for _ in range(12)) for _ in range(4000))
    card = "4111 1111 1111 1111"
    got = [x["text"] for x in pseudonyms.pseudonymise(spark.createDataFrame(
        [(1, "x@a" + ".b" * 100_000), (2, f"{numbers}\n{card}\n"), (3, card)], "doc_id int, text string"), "k").orderBy("doc_id").collect()]
    assert got[0].startswith("user-") and got[0].endswith("@a" + ".b" * 100_000)
    assert got[1].endswith(f"\n{got[2]}\n") and got[2] != card


def test_each_view_hands_on_its_surest_documents(spark):
    """From all of the pool, whatever partition they are in."""
    r = np.random.default_rng(2)
    x, m = r.normal(size=(500, 3)).astype(np.float16), r.integers(0, 2, (500, 2)).astype(np.float16)
    pool = spark.createDataFrame([(k, a.tobytes(), b.tobytes()) for k, (a, b) in enumerate(zip(x, m, strict=True))],
                                 "tie long, x binary, m binary").repartition(7)
    weights, scales = [np.array([1.0, -2.0, 0.5, 0.1]), np.array([1.0, 0.5, -1.0])], [np.array([2.0, 0.3]), np.array([1.0, 0.0])]
    got = quality.most_confident(pool, weights, scales, 20).to_pylist()
    for view, (rows, w, s) in enumerate(zip((x, m), weights, scales, strict=True)):
        score = (rows.astype(float) @ w[:-1] + w[-1]) * s[0] + s[1]
        for good in (0, 1):
            want = np.lexsort((np.arange(500), -score if good else score))[:20]
            assert {g["tie"] for g in got if (g["view"], g["good"]) == (view, good)} == set(want.tolist())
