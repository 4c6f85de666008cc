"""Each text operator against a plain version of itself, on small rows with nulls, ties and repeats."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tablekit.llm import archive_audit, byte_bpe, decontaminate, line_dedup, quality_rules, secret_scan, simhash, substring_dedup, tool_calls, toxicity
from tablekit.llm.components import components
from tablekit.llm.fuzzy_lexicon import FuzzyLexicon
from tablekit.llm.suffix_array import suffix_array
from tablekit.llm.trigrams import trigram_query
from tablekit.sources.catalog import fresh_path, read_table

COLUMNS = "doc_id long, text string, n_words string"  # an extra column whose name clashes with a result


def docs_of(spark, texts):
    rows = [(None if t == "no id" else i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, 80) for _ in range(12)]
    near = base[0].replace(" ", "  ", 1)
    return [None, "", " \n\t", "no id", "short", *base, base[0], base[0], near, base[1] + "\n" + words(rng, 60), "z" * 5000, words(rng, 20_000)]


def test_quality_counts_and_rules(spark):
    rng = random.Random(5)
    good = [words(rng, 60) for _ in range(300)]
    junk = [w.replace(" ", "### ") for w in good[:100]]
    docs = docs_of(spark, [None, "", "a b c a b c", "x\nx\n\n", *good, *junk])
    counts = {r.doc_id: r for r in quality_rules.with_counts(docs).select("row.doc_id", *quality_rules.COUNTS).collect()}
    assert counts[0].n_words == counts[1].n_words == 0
    assert (counts[2].n_words, counts[2].n_repeat_words, counts[3].n_dup_lines) == (6, 6, 1)
    labels = docs.filter("doc_id > 3").select("doc_id", (F.col("doc_id") < 304).cast("int").alias("quality"))
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(4, 304))
    none = quality_rules.judge(docs, labels.filter("false"))
    assert none.filter("kept").count() == 400
    assert quality_rules.judge(docs.filter("false"), labels).count() == 0


def test_rare_junk_gets_a_rule(spark):
    rng = random.Random(7)
    good = [words(rng, 60) for _ in range(3000)]
    docs = docs_of(spark, [*good, *(w.replace(" ", "# ", rng.randint(20, 50)) for w in good[:60])])
    labels = docs.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs, labels).collect()) == list(range(3000))


def test_common_lines_stay_in_the_largest_document(spark):
    line = "  This line repeats in MANY documents "
    docs = docs_of(spark, [None, line, f"a\n{line.lower()}", f"{line}\nb\n{line}", "only here, but long enough to count", ""])
    cut = {r.doc_id: r.text for r in line_dedup.deduplicated(docs).collect()}
    assert cut == {0: "", 1: "", 2: "a", 3: f"{line}\nb\n{line}", 4: "only here, but long enough to count", 5: ""}
    assert line_dedup.deduplicated(docs.filter("false")).count() == 0


def test_line_runs_add_up_and_can_be_reopened(spark):
    folder = fresh_path(spark, "runs")
    for k in range(5):  # each batch opens the folder anew, as a later session would
        runs = line_dedup.LineRuns(spark, folder, fanout=2)
        runs.add(spark.createDataFrame([("all", f"d{k}"), ("all", "a"), (f"{k}", f"d{k}")], "key string, doc_id string"))
    # Made up for the test: a batch that stopped before it was complete.
    spark.range(3).write.parquet(f"{folder}/batches-00000005-00000005/part")
    runs = line_dedup.LineRuns(spark.newSession(), folder, fanout=2)
    assert runs.ranges() == [(0, 3), (4, 4)]
    runs.add(spark.createDataFrame([("all", "z")], "key string, doc_id string"))
    assert {r.key: (r.n, r.doc_id) for r in runs.read().collect()} == {"all": (11, "z"), **{f"{k}": (1, f"d{k}") for k in range(5)}}


def test_common_lines_of_documents_with_text_ids(spark):
    line = "a line that stands in many documents"
    docs = spark.createDataFrame([("b", line), ("a", f"x\n{line}"), (None, line), ("c", f"{line} "), ("c", "short")], "doc_id string, text string")
    assert sorted((r.doc_id or "", r.text) for r in line_dedup.deduplicated(docs).collect()) == [("", line), ("a", "x"), ("b", ""), ("c", f"{line} "), ("c", "short")]


def test_lines_as_a_plain_version_cuts_them(spark):
    rng = random.Random(21)
    pool = [words(rng, rng.randint(2, 5)) for _ in range(30)]
    texts = ["\n".join(rng.choice([str, str.upper, "\t{} ".format])(rng.choice(pool)) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    key = lambda x: x.strip(" \t\r\x0b\x0c").lower()
    holders = {}
    for i, t in enumerate(texts):
        for k in {key(x) for x in t.split("\n")}:
            holders.setdefault(k, []).append(i)
    gone = lambda k, i: len(k) >= 20 and len(holders[k]) >= 3 and i != holders[k][-1]
    want = {i: "\n".join(x for x in t.split("\n") if not gone(key(x), i)) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in line_dedup.deduplicated(docs_of(spark, texts)).collect()} == want != dict(enumerate(texts))


def test_simhash_groups(spark, texts):
    docs = docs_of(spark, texts)
    prints = [simhash.fingerprint_of(t) for t in texts]
    rows = simhash.groups(docs).collect()
    assert len(rows) == len(texts)
    same = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 3
    groups = {i: i for i in range(len(texts))}
    for _ in texts:
        for i, a in enumerate(prints):
            groups[i] = min(groups[j] for j, b in enumerate(prints) if same(a, b))
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == {i: g for i, g in groups.items() if texts[i] != "no id"}
    assert simhash.one_of_each(docs.union(docs.limit(8))).filter("doc_id IS NOT NULL").count() == len(set(groups.values()) - {3})
    assert simhash.groups(docs.filter("false")).count() == 0


def test_near_pairs_find_every_link(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(150)}
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    got = {(r.a, r.b) for r in simhash.near_pairs(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (1, 0)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_benchmark_items_inside_long_documents(spark):
    rng = random.Random(2)
    items = [words(rng, n) for n in (6, 12, 40)] + ["too short", None]
    long = words(rng, 3000)
    docs = docs_of(spark, [None, "", long, long + " " + items[0].upper().replace(" ", ", ") + ". " + long, f"{items[1]} {items[2]}", " ".join(items[2].split()[:20])])
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, table).collect()) == [(3, 0), (4, 1), (4, 2)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, table).collect()) == [0, 1, 2, 5]
    assert decontaminate.leaks(docs, table.filter("false")).count() == 0


def test_secrets(spark):
    # All credentials here are made up for the test.
    key, digest = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    texts = [None, "", f"é PassWord = '{digest}' {key}", "token: short", f"x{digest[:-1]}", "secret=aaaaaaaa secret=aaaaaaaa"]
    got = {r.doc_id: r.spans for r in secret_scan.scan(docs_of(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [[2, 0, 46], [14, 2, 46], [48, 1, 68]], 3: [], 4: [], 5: [[0, 0, 15], [16, 0, 31]]}


def test_trigram_queries():
    assert trigram_query("[0-9]+") == {frozenset()}
    assert trigram_query("ab?cde") == {frozenset({"abc", "bcd", "cde"}), frozenset({"acd", "cde"})}
    assert trigram_query("(foo|bar)x*end") == {frozenset({"foo", "end"}), frozenset({"bar", "end"})}


def test_fuzzy_lexicon():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            following = [i]
            for j, y in enumerate(b, 1):
                following.append(min(row[j] + 1, following[-1] + 1, row[j - 1] + (x != y)))
            row = following
        return row[-1]

    rng = random.Random(4)
    terms = ["".join(rng.choices("ab", k=n)) for n in (3, 5, 6, 7, 9)]
    lexicon = FuzzyLexicon(terms)
    assert [FuzzyLexicon(["vrak", "zul"], others=["brak"]).distance(w) for w in ("vrak", "vrac", "brak", "zu")] == [0, 1, -1, -1]
    for _ in range(3000):
        word = "".join(rng.choices("ab", k=rng.randint(0, 10)))
        near = [d for t in terms if (d := distance(word, t)) <= (1 if len(t) >= 5 else 0)]
        assert lexicon.distance(word) == min(near, default=-1), word


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    clean = [words(rng, 40) for _ in range(400)]
    # "vrakkon" and "zulmert" are made up for the test and stand for abuse.
    texts = [t.replace(" ", rng.choice([" vrakkon ", " zulmert "]), 2) if i % 4 == 0 else t for i, t in enumerate(clean)]
    docs = docs_of(spark, [*texts, None, "", "you vrakon zulmert"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(400) if got[i].held_out)
    assert (got[400].predicted, got[401].predicted, got[402].predicted) == (0, 0, 1)
    assert toxicity.score(docs, labels.filter("false")).filter("score = 0").count() == 403


def test_toxic_terms_come_from_all_labelled_documents(spark):
    rng = random.Random(9)
    # "vrakkon" and "zulmert" are made up for the test and stand for abuse; one is rare.
    abuse = lambda i: "" if i % 4 else " zulmert" if i % 40 == 0 else " vrakkon"
    docs = docs_of(spark, [*(words(rng, 40) + abuse(i) for i in range(600)), words(rng, 40) + " zulmert"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    assert toxicity.score(docs, labels, most_rows=80).filter("doc_id = 600").first().predicted == 1


def test_misspelled_short_terms_count_and_their_clean_neighbours_do_not(spark):
    rng = random.Random(10)
    # "vrik" is made up for the test and stands for abuse; "brik" stands for a harmless word.
    abuse = lambda i: " brik" if i % 4 else " vrik vrik" if i % 8 else f" vr{rng.choice('aelmnostuwxyz')}k" * 2
    texts = [words(rng, 40) + abuse(i) for i in range(400)]
    docs = docs_of(spark, [*texts, words(rng, 40) + " vrjk vrjk", words(rng, 40) + " brik brik"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score(docs, labels).filter("doc_id >= 400").collect()}
    assert got == {400: 1, 401: 0}


def test_training_texts_are_those_of_least_hash(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    allowed = docs.filter(~toxicity.held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id")).collect()
    for most in (20, 5000):
        assert {r.text for r in toxicity.training_texts(docs, labels, most).collect()} == {r.text for r in allowed[:most]}


def test_bpe_round_trip_and_merge_order(spark):
    vocabulary = [bytes([b]) for b in range(256)] + [b"he", b"ll", b"hell", b" w", b"llo", "é".encode()]
    model = byte_bpe.model_bytes(vocabulary)
    texts = [None, "", "hello  world\n", "é\x00ǅ▁ 日本", "l" * 4000]
    rows = byte_bpe.encoded(docs_of(spark, texts), model)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows.collect()}
    assert rows.filter("NOT round_trip").count() == 0
    assert ids[0] == [] and ids[2][:2] == [258, ord("o")]
    assert {r.doc_id: r.text for r in byte_bpe.decoded(rows, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(0)
    for n, letters in ((1, 2), (60, 2), (300, 3), (300, 255)):
        text = rng.integers(0, letters, n).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text, n).tolist() == sorted(range(n), key=lambda i: data[i:])


@pytest.mark.parametrize("most_kinds", [20_000, 1])
def test_repeated_strings_go(spark, texts, monkeypatch, most_kinds):
    monkeypatch.setattr(substring_dedup, "MOST_KINDS", most_kinds)
    rng = random.Random(8)
    passage = words(rng, 50)
    texts = [*texts, *(words(rng, 30 + i) + passage + words(rng, 40) for i in range(4))]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    got = {r.doc_id: r for r in substring_dedup.without_repeats(docs_of(spark, texts)).collect()}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        if texts[k] != "no id":
            assert hashlib.sha256(bytes(got[k].kept)).digest() == hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).digest()


def test_audit_finds_each_difference(spark):
    rows = [("a", i * 50, f"record {i}") for i in range(200)] + [("b", 0, None), (None, 1, "x")]
    other = [r for r in rows if r[1] != 500] + [("b", 70, "new")]
    other[3] = ("a", 150, "damaged")
    left, right = (spark.createDataFrame(x, "archive string, offset long, record string") for x in (rows, other))
    got = archive_audit.audit(left, right, range_bytes=200, fanout=3)
    assert sorted((r.archive, r.offset, r.status) for r in got.collect()) == [("a", 150, "changed"), ("a", 500, "missing"), ("b", 70, "added")]
    assert archive_audit.audit(left, left).count() == 0


def test_tool_calls_are_linked_and_ordered(spark):
    # Made-up calls for the test.
    calls = [
        (1, 1, "a", "add", '{"y":2,"x":1}', []), (1, 2, "b", "add", '{"x":1}', ["a", "gone"]), (1, 3, "c", "add", "not json", ["b"]),
        (1, 4, "d", "add", '{"x":1,"y":"2"}', ["e"]), (1, 5, "e", "add", '{"x":1,"y":3}', ["d"]), (1, 9, "a", "add", "{}", None), (2, 1, None, None, None, None),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 7, "lost", "?"), (1, 8, "a", "late")], "conv_id long, turn long, call_id string, content string")
    schemas = {"add": {"x": ("BIGINT", True), "y": ("BIGINT", True)}}
    got = {r.call_id: r for r in tool_calls.link(calls, results, schemas).collect()}
    assert {k: (r.depth, r.status) for k, r in got.items()} == {
        "a": (0, "ok"), "b": (1, "missing y"), "c": (2, "arguments are not JSON"), "d": (None, "y is not BIGINT"), "e": (None, "circular"), "lost": (None, "no call")}
    assert got["a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_conversations_may_use_the_same_identifiers(spark):
    # Made-up calls for the test.
    calls = [(c, t, f"call_{t}", "add", '{"x":%d}' % c, ["call_1"] if t == 2 else []) for c in (1, 2) for t in (1, 2)] + [(None, 1, "call_1", "add", "{}", [])]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(c, t, f"call_{t}", f"{c}-{t}") for c, t in ((1, 1), (1, 2), (2, 2))], "conv_id long, turn long, call_id string, content string")
    got = tool_calls.link(calls, results, {"add": {"x": ("BIGINT", True)}}).collect()
    assert sorted((r.conv_id, r.call_id, r.depth, r.status) for r in got) == [
        (1, "call_1", 0, "ok"), (1, "call_2", 1, "ok"), (2, "call_1", 0, "no result"), (2, "call_2", 1, "ok")]
    assert {r.json for r in got if r.status == "ok"} == {'{"arguments":{"x":%d},"id":"call_%d","name":"add","result":"%d-%d"}' % (c, t, c, t) for c, t in ((1, 1), (1, 2), (2, 2))}


def test_a_quotation_may_be_long(spark):
    quote = toxicity.hit_features(("vrakkon",))  # made up for the test, stands for abuse
    texts = ['"' + "word " * 60 + "vrakkon" + " word" * 60 + '"', '"' + "word " * 60 + "vrakkon", "vrakkon"]
    quoted = [r.x[2] > 0 for r in docs_of(spark, texts).select(quote("text").alias("x")).collect()]
    assert quoted == [True, False, False]


def test_rows_without_an_id_are_searched_for_benchmark_items(spark):
    rng = random.Random(22)
    item, other = words(rng, 12), words(rng, 12)
    docs = spark.createDataFrame([(None, f"x {item}"), (None, words(rng, 30)), (3, item), (3, "harmless"), (4, other)], "doc_id long, text string")
    items = spark.createDataFrame([(None, item), (None, None), (7, other)], "item_id long, text string")
    assert sorted(((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()), key=str) == [(3, None), (4, 7), (None, None)]
    kept = sorted(((r.doc_id, len(r.text.split())) for r in decontaminate.without_leaks(docs, items).collect()), key=str)
    assert kept == [(3, 1), (None, 30)]


def test_leaks_as_a_plain_version_finds_them(spark):
    rng = random.Random(23)
    items = [words(rng, rng.randint(5, 60)) for _ in range(25)]
    def damaged(text):
        parts = text.split()
        for _ in range(rng.randint(0, 2)):
            parts[rng.randrange(len(parts))] = "changed"
        return " ".join(parts)
    texts = [" ".join([words(rng, rng.randint(0, 300)), damaged(rng.choice(items)), words(rng, 20)]) for _ in range(80)]
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [t.split()] for i in range(len(w) - 4)}
    want = {(i, k) for i, t in enumerate(texts) for k, x in enumerate(items) if 10 * len(shingles(t) & shingles(x)) >= 8 * len(shingles(x))}
    found = decontaminate.leaks(docs_of(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert 10 < len(want) < 80


def test_one_of_each_keeps_columns_without_an_order(spark):
    docs = spark.createDataFrame([(1, "a b c d", {"x": 1}), (1, "a b c d", {"x": 2}), (2, "a b c d", None), (None, "a b c d", {})], "doc_id long, text string, more map<string, int>")
    assert sorted(str(r.doc_id) for r in simhash.one_of_each(docs).collect()) == ["1", "None"]


def test_quality_counts_as_a_plain_version_counts(spark):
    rng = random.Random(24)
    texts = ["".join(rng.choices(["a", "b ", "c\n", " ", "\n", "é ", "#", "\t", "<", "a a a "], k=rng.randint(0, 80))) for _ in range(200)]

    def counts(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        lines, seen = 0, set()
        for line in text.split("\n"):
            lines += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
            seen.add(line)
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)

    rows = quality_rules.with_counts(docs_of(spark, texts)).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: counts(t) for i, t in enumerate(texts)}


def test_secrets_as_plain_expressions_find_them(spark):
    rng = random.Random(25)
    # Made-up fragments for the test; none is a real credential.
    parts = ["password", "Token", "api_key", "=", ": ", '"', " ", "AKIA", "ABCD1234", "deadbeef0123", "é", "x", "\n", "secret"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    plain = [
        (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
        (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    want = {i: sorted([m.start(), k, m.end()] for k, (p, fits) in enumerate(plain) for m in p.finditer(t) if fits(m)) for i, t in enumerate(texts)}
    got = {r.doc_id: [x for x in r.spans if x[1] < 3] for r in secret_scan.scan(docs_of(spark, texts)).collect()}
    assert got == want and sum(map(len, want.values())) > 100


def test_tokens_equal_those_of_another_library(spark, data_root):
    path = byte_bpe.default_vocabulary()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = byte_bpe.encoded(docs, byte_bpe.model_bytes(byte_bpe.read_ranks(path))).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: other.encode_ordinary(t) for i, t in texts.items()}


def test_the_whole_pipeline(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = read_table(spark, base, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = corpus_pipeline.run(spark, base).collect()
    assert 0 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} <= set(texts) and all(r.round_trip for r in rows)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "benchmark decontamination", "tokenization"]
    assert corpus_pipeline.near_duplicates(spark, docs.filter("false"), base).columns == docs.columns
