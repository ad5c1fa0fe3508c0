"""Document operators against brute-force versions on small, odd rows.

All texts, ids, card numbers and addresses here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash

from shoal.llm import (
    decontamination, exact_dedup, language_id, language_model, line_dedup, mixing, pseudonyms, quality,
    simhash, substring_dedup,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, score string, n_words string"
BLANK = re.compile(r"[\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    words = ["river", "stone", "Äpfel", "the", "of", "x1", "Moss", "über", "lamp", "oak"]
    passage = " ".join(r.choice(words) + str(i) for i in range(40))
    menu = "  Home | Products | Contact | Terms of service | Help\t"
    texts = [None, "", " \t\n", "a", "a  b", "a b", "A b", "same\nsame\n", "--" * 300, "ab" * 90, "é" * 120,
             passage, "x " + passage, passage.upper(), passage[:150] + "?" + passage[150:], passage + " " + passage]
    texts += [f"{menu}\n{' '.join(r.choices(words, k=30))}\n{menu.upper() if i % 2 else menu}" for i in range(8)]
    texts += [" ".join(r.choices(words, k=r.randrange(1, 80))) for _ in range(40)]
    texts += [" ".join(f"w{i}" for i in range(5000))]
    texts += texts[10:30]  # exact copies
    ids = r.sample(range(1000), len(texts))
    return [(d, t, r.choice(["en", "de", None]), r.choice(["b", "a", None]), len(t or ""), "?", "?", "?", "?")
            for d, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Rows that repeat whole, repeat an id with another text, or have no id."""
    more = [rows[11], rows[11], (rows[12][0], "another text", *rows[12][2:]), (None, "no id", *[None] * 7), (None, None, *[None] * 7)]
    return spark.createDataFrame(rows + more, SCHEMA)


def test_exact_duplicates(docs, rows):
    groups = {}
    for d, t, *_ in rows:
        groups.setdefault(BLANK.sub(" ", t or ""), []).append(d)
    want = {d: (min(g), len(g), d == min(g), sha(t)) for t, g in groups.items() for d in g}
    for limit in (1 << 20, 1):  # the second deals every group of copies over several runs
        got = exact_dedup.mark_exact_duplicates(docs, limit).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want


@pytest.mark.parametrize("plan, sql", [
    (exact_dedup.exact_duplicates, exact_dedup.EXACT_DUPLICATES_SQL),
    (line_dedup.common_lines_dropped, line_dedup.COMMON_LINES_DROPPED_SQL)])
def test_against_sql(spark, data_dir, plan, sql):
    base = f"{data_dir}/sf0.001"
    got = plan(spark, base).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
    want = con.sql(sql).df()
    assert sorted(map(tuple, got[want.columns].values.tolist())) == sorted(map(tuple, want.values.tolist()))


def test_common_lines(docs, rows):
    holders = {}
    for d, t, *_ in rows:
        for line in (t or "").split("\n"):
            key = lower(line).strip(" \t\n\x0b\x0c\r")
            if len(key) >= 40:
                holders.setdefault(key, set()).add(d)
    got = {r["doc_id"]: r for r in line_dedup.drop_common_lines(docs).collect()}
    for d, t, *_ in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if len(h := holders.get(lower(x).strip(" \t\n\x0b\x0c\r"), ())) < 5 or d == max(h)]
        assert (got[d]["text"], got[d]["n_lines"], got[d]["n_dropped"]) == ("\n".join(left), len(lines), len(lines) - len(left))
    assert any(r["n_dropped"] for r in got.values())


def test_mixing(spark, docs, rows):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 3165 words: a and the null source (weight 5) stop at twice their words, b and c share the rest 2 to 1
    assert targets["a"] == 200 and targets[None] == 20
    assert targets["b"] == pytest.approx(1963.333, abs=0.01) and targets["c"] == pytest.approx(981.667, abs=0.01)
    first, second = (mixing.mix_sources(docs, block_rows=10).collect() for _ in range(2))
    taken = {r["doc_id"]: r["taken"] for r in first}
    assert taken == {r["doc_id"]: r["taken"] for r in second}
    assert len(taken) == len(rows)
    assert all(r["size"] == len(BLANK.sub(" ", r["text"] or "").split()) and 0 <= r["taken"] <= 2 * r["size"] for r in first)
    per_doc = spark.createDataFrame([(i, "w " * (1 + i % 50), f"s{i % 3}") for i in range(3000)], "doc_id long, text string, source string")
    got = mixing.mix_sources(per_doc, block_rows=100).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert all(r[1] == pytest.approx(r[2], rel=0.02) for r in got)


def test_pseudonyms(spark):
    def replaced(*texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        return [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(df, "k").orderBy("doc_id").collect()]

    out = replaced("card 4111 1111 1111 1111.", "again 4111111111111111", "bad 4111111111111112", "on 1999-12-31, not 1999-13-31",
                   "ip 10.0.0.1 not 10.0.0.300", "+1 (555) 010-0199", "123-45-6789", "me@example.com", None, "", "no data")
    assert [n for _, n in out] == [1, 1, 0, 1, 1, 1, 1, 1, 0, 0, 0]
    digits = [re.sub(r"\D", "", t) for t, _ in out[:2]]
    assert digits[0] == digits[1] != "4111111111111111" and re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4}\.", out[0][0])
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits[0]))) % 10 == 0
    assert out[2][0] == "bad 4111111111111112" and out[8][0] is None and out[9][0] == ""
    # a permutation: all days of some months get different valid days
    days = replaced(*[f"2001-{m:02}-{d:02}" for m in range(1, 13) for d in range(1, 29)])
    assert len({t for t, _ in days}) == 336 and all(re.fullmatch(r"\d{4}-\d\d-\d\d", t) for t, _ in days)


def test_cards_beside_other_numbers(spark):
    # made-up texts around well-known trial card numbers
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "378282246310005", "5555-5555-5555-4444"]
    around = ["{}", "{} 12/28", "{} 123", "{} 12/28 123", "7 {}", "12 {}", "2024 {} 2028-12-31", "{} 555-010-0199", "{} 4012 8888 8888 1881"]
    df = spark.createDataFrame([(i, a.format(c)) for i, (c, a) in enumerate((c, a) for c in cards for a in around)], "doc_id long, text string")
    got = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(df, "k").orderBy("doc_id").collect()]
    for k, card in enumerate(cards):
        mine = got[k * len(around):][:len(around)]
        new = mine[0][0]
        assert new != card and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", card)
        assert [t for t, _ in mine[:6]] == [a.format(new) for a in around[:6]]
        assert all(new in t for t, _ in mine) and [n for _, n in mine] == [1] * 6 + [2] * 3


def test_phone_numbers_in_any_spacing(spark):
    # made-up phone numbers
    same = ["+1 (743) 555-3824", "+17435553824", "7435553824", "(743)5553824", "(743) 555-3824", "743-555-3824", "743.5553824", "17435553824", "+1743-555-3824"]
    other = ["0.7435553824", "1735553824", "74355538241234567890"]
    lines = [f"{a}{i % 10}{b}{i:04}" for a, b in (("74", "555"), ("14", "555"), ("74", "055")) for i in range(100)]
    texts = [f"call {t}, please" for t in same] + other + [f"{x[:3]}-{x[3:6]}-{x[6:]}" for x in lines]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in pseudonyms.pseudonymise(df, "k").orderBy("doc_id").collect()]
    new = {re.sub(r"\D", "", t)[-10:] for t in got[:len(same)]}
    assert len(new) == 1 and new != {"7435553824"} and re.fullmatch(r"[2-9]\d\d[2-9]\d{6}", new.pop())
    assert [re.sub(r"\d", "0", t) for t in got[:len(same)]] == [re.sub(r"\d", "0", t) for t in texts[:len(same)]]
    assert got[len(same):][:len(other)] == other
    moved = got[len(same) + len(other):]
    assert len(set(moved)) == len(lines) and all(re.fullmatch(r"\d{3}-\d{3}-\d{4}", t) for t in moved)
    assert all((t[0] > "1", t[0] > "1" and t[4] > "1") == (x[0] > "1", x[0] > "1" and x[3] > "1") for t, x in zip(moved, lines, strict=True))


def test_lines_with_equal_hashes_count_apart(spark):
    # made-up lines that xxhash64 can't tell apart from its usual seed
    fill = "abcdefghijklmnopqrstuvwx"
    a, b = (f"{x}{fill}{y}{fill}" for x, y in (("vjqndmwa", "6tkbrk32"), ("g7pb0yvb", "exz8wcn6")))
    assert a != b and xxhash.xxh64(a.encode(), seed=42).digest() == xxhash.xxh64(b.encode(), seed=42).digest()
    docs = spark.createDataFrame([(i, a if i % 2 else b) for i in range(8)], "doc_id long, text string")
    assert {r["n_dropped"] for r in line_dedup.drop_common_lines(docs).collect()} == {0}


def test_contamination(spark, docs, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("i1", rows[11][1]), ("i2", "Moss"), ("i2", "the of the"), ("i3", None), ("i4", "?!"), (None, "unseen words")]
    windows = {}
    for i, t in items:
        w = word.findall(lower(t))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(i or "")
    bench = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (8 << 20, 100):  # the second needs several passes
        for r in decontamination.mark_contamination(docs, bench, block_bytes=block_bytes).collect():
            w, hit, found = word.findall(lower(r["text"])), set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k:k + n]) in windows:
                        found |= windows[tuple(w[k:k + n])]
                        hit |= set(range(k, k + n))
            assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(w), len(hit), sorted(found))
            assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_simhash(docs, rows):
    def code(text):
        w = BLANK.sub(" ", lower(text)).split(" ")
        w = [x for x in w if x]
        parts = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
        hashes = [xxhash.xxh64(p.encode(), seed=42).intdigest() for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {d: code(t) for d, t, *_ in rows}
    first = {d: d for d in codes}
    for _ in codes:
        new = {d: min(first[e] for e in codes if (codes[d] ^ codes[e]).bit_count() <= 2) for d in codes}
        if new == first:
            break
        first = new
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (codes[d], first[d]) for d in codes}


def test_simhash_tree():
    r = np.random.default_rng(1)
    near = np.uint64(5) ^ (np.uint64(1) << r.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << r.integers(0, 64, 300).astype(np.uint64))
    codes = np.unique(np.concatenate([near, r.integers(0, 1 << 62, 200).astype(np.uint64)]))
    a, b = simhash.close_in_tree(codes, 2)
    want = {(i, i + 1 + int(j)) for i in range(len(codes)) for j in np.flatnonzero(np.bitwise_count(codes[i + 1:] ^ codes[i]) <= 2)}
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == want


def test_repeated_strings(docs, rows):
    for length in (100, 7):
        seen, want = set(), {}
        for d, t, *_ in sorted(rows):
            b = (t or "").encode()
            gone = bytearray(len(b))
            for p in range(len(b) - length + 1):
                if b[p:p + length] in seen:
                    gone[p:p + length] = b"\1" * length
                seen.add(b[p:p + length])
            want[d] = (len(b), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(b, gone, strict=True) if not g))
        got = substring_dedup.drop_repeated_strings(docs, length, block_bytes=2000).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


@pytest.mark.parametrize("collide", [False, True])
def test_suffix_order(monkeypatch, collide):
    """Also when all hashes are equal, so that only the bytes tell texts apart."""
    if collide:
        monkeypatch.setattr(substring_dedup, "powers", lambda n: np.zeros(n, np.uint64))
    r = np.random.default_rng(3)
    texts = r.integers(97, 99, (400, 12)).astype(np.uint8)
    start = np.repeat([0, 3], 400)
    row, bucket = np.tile(np.arange(400), 2), start * 10 + np.tile(np.arange(400) // 150, 2)
    got = substring_dedup.Suffixes(texts, row, start, bucket, 7).repeated()
    seen = set()
    for k in range(800):
        text = bucket[k], texts[row[k], start[k]:start[k] + 7].tobytes()
        assert got[k] == (text in seen)
        seen.add(text)


@pytest.mark.parametrize("order", [2, 3])
def test_language_model(docs, rows, order):
    held = {d: d % 5 == 0 for d, *_ in rows}
    texts = {d: [w for w in BLANK.sub(" ", lower(t)).split(" ") if w] + [None] for d, t, *_ in rows}
    grams = Counter(tuple(w[i:i + n]) for d, w in texts.items() if not held[d] for n in range(1, order + 1) for i in range(len(w) - n + 1))
    one = {g: c for g, c in grams.items() if len(g) == 1}
    n, kinds = sum(one.values()), len(one)

    def probability(words):
        if len(words) == 1:
            return (grams[words] + 1) / (n + kinds + 1)
        return (grams[words] + 3 * probability(words[1:])) / (grams[words[:-1]] + 3)

    scored = language_model.score_documents(
        docs.selectExpr("doc_id", "text", "doc_id % 5 = 0 held_out"), order=order, prior=3.0, block_bytes=3000)
    for r in scored.collect():
        w = texts[r["doc_id"]]
        base = [probability((x,)) for x in w]
        full = [probability(tuple(w[max(0, i + 1 - order):i + 1])) for i in range(len(w))]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum((x,) in one for x in w), n)
        assert r["base_score"] == pytest.approx(sum(map(math.log10, base)))
        assert r["score"] == pytest.approx(sum(map(math.log10, full)))


def test_language_model_keeps_control_characters_apart(spark):
    docs = spark.createDataFrame([(1, False, "a\x00b"), (2, True, "a\x01b"), (3, True, "A\x00b")], "doc_id long, held_out boolean, text string")
    got = {r["doc_id"]: r["n_known"] for r in language_model.score_documents(docs).collect()}
    assert got == {1: 2, 2: 1, 3: 2}  # the end of a text is always known


def test_language_of_copies_is_learned(spark):
    # made-up texts: one language has a single text, many times
    rows = [("pomarańcza żółta łódź", "pl")] * 3000 + [(f"the ship number {i} and the sea", "en") for i in range(400)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    assert model.predict("żółta łódź")[0] == "pl" and model.predict("a ship on the sea")[0] == "en"


def test_language_id_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    got = language_id.predicted_languages(spark, base).filter("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) / len(got) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)


def test_quality_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(docs, labels.filter("doc_id % 3 > 0"))
    got = quality.score_quality(docs.join(labels, "doc_id").filter("doc_id % 3 = 0"), model).collect()
    right = [(r["quality_score"] >= 0.5) == (r["quality"] == 1 and r["toxic"] == 0) for r in got]
    assert sum(right) / len(right) > 0.97


def operators(spark):
    bench = spark.createDataFrame([("i", "another text")], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    return {
        "exact": exact_dedup.mark_exact_duplicates, "lines": line_dedup.drop_common_lines, "mix": mixing.mix_sources,
        "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "k"), "benchmark": lambda d: decontamination.mark_contamination(d, bench),
        "simhash": simhash.near_duplicates, "strings": substring_dedup.drop_repeated_strings,
        "model": lambda d: language_model.score_documents(d.selectExpr("*", "false held_out")),
        "language": lambda d: language_id.identify(d, language_id.fit(d)),
        "quality": lambda d: quality.score_quality(d, quality.fit(d, labels)),
    }


def test_odd_rows_and_empty_tables(spark, odd):
    n = odd.count()
    for name, apply in operators(spark).items():
        assert len(apply(odd).collect()) == n, name
        assert apply(odd.limit(0)).collect() == [], name
    kept = exact_dedup.mark_exact_duplicates(odd).filter("kept")
    assert kept.count() == kept.select("text_sha256").distinct().count()
