"""Similar documents, collocations and filter interactions against plain versions, on small rows with nulls, ties and repeats."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tablekit.llm import collocations, filter_audit, jaccard_join
from tablekit.llm.text_trie import TextTrie

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def edited(rng, text, changes):
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), changes):
        parts[i] = words(rng, 1)
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    passage = words(rng, 60)
    out = [None, "", " \t\n", "One two", "one  TWO", "é Ö ü", "É Ö ü", words(rng, 30_000)]
    for n in (5, 9, 40, 64, 130, 400):
        base = words(rng, n)
        out += [base, base.upper(), *(edited(rng, base, rng.randint(0, 1 + n // 40)) for _ in range(25))]
        out += [base + " " + words(rng, k) for k in (1, n // 5, n // 4, n)]
    return out + [words(rng, 80) + " " + passage + " " + words(rng, 20) for _ in range(20)]


def similar_groups(texts):
    """Smallest position linked to each text, by comparing all pairs."""
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def test_similar_documents(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    sets, group = similar_groups(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.groups(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(texts) - 80
    assert jaccard_join.groups(docs.filter("false")).count() == 0


def test_similar_documents_with_repeated_and_missing_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([("y", text), ("x", text), ("x", text), (None, text), (None, None), ("z", "other words")], "doc_id string, text string")
    got = sorted(((r.doc_id, r.component_id) for r in jaccard_join.groups(docs).collect()), key=str)
    assert got == [("x", "x"), ("x", "x"), ("y", "x"), ("z", "z"), (None, "x"), (None, None)]


def test_linked_sets_share_enough_offers():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(4, 700))
        a = rng.integers(0, 2**64, n, dtype=np.uint64)
        cut = rng.integers(0, n // 9 + 1)
        b = np.concatenate([a[cut:], rng.integers(0, 2**64, int(rng.integers(0, n // 9 + 1)), dtype=np.uint64)])
        both = len(np.intersect1d(a, b))
        if 100 * both < 80 * (len(a) + len(b) - both):
            continue
        shared = np.intersect1d(*(jaccard_join.offers(np.unique(x)) for x in (a, b)))
        bands = Counter((shared & np.uint64(63)).tolist())
        assert any(found >= jaccard_join.spare_offers(band) for band, found in bands.items()), (len(a), len(b), both)


@pytest.mark.parametrize("block", [3, 1000])
def test_near_copies_that_share_many_keys_are_paired_once(spark, block):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60)
    copies = [(bytes([i]), [*base[1:].tolist(), i]) for i in range(12)]
    sets = spark.createDataFrame(copies, "node binary, shingles array<long>")
    keys = [int(k) * 64 + 5 for k in rng.integers(-(2**40), 2**40, 40)]
    apart = spark.createDataFrame([(k, node, node, 12) for k in keys for node, _ in copies], "key long, node binary, root binary, held long")
    pairs = [(bytes(r.a), bytes(r.b)) for r in jaccard_join.close_pairs(apart, jaccard_join.short_sketches(sets), block).collect()]
    assert sorted(pairs) == [(bytes([i]), bytes([j])) for i in range(12) for j in range(i + 1, 12)]


def best_phrases(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p and a >= f[q]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("slices", [2, 256])
def test_collocations(spark, monkeypatch, slices):
    rng = random.Random(12)
    monkeypatch.setattr(collocations, "SLICES", slices)
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 500)
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(["Ab", "b", "c", "d\x01", "é"], k=60)).replace("b c", "b, c", 2)) for _ in range(150)]
    rows += [("en", "in spite of it all. In spite\tof it  all\nin spite of")] * 40 + [("en", None), (None, ""), ("fr", "?!")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=20, most=30).collect())
    assert got == best_phrases(rows, 20, 30)
    assert len(got) > 40
    assert collocations.collocations(docs.filter("false")).count() == 0


def test_trie_keeps_texts_apart():
    rng = random.Random(13)
    texts = {"".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(500)}
    trie = TextTrie()
    for text in texts:
        trie.end_of(text).held = text
    assert {text: held for text, held in trie} == {t: t for t in texts}
    assert all(trie.end_of(t).held == t for t in texts)


@pytest.mark.parametrize("range_bytes", [32 << 20, 3000])
def test_filter_interactions(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", range_bytes)
    rng = random.Random(14)
    texts = [None, "", *(words(rng, rng.randint(150, 260), rng.choice(["ab", "abcdefgh", "abcdefgH"])) + rng.choice(["", " #"]) for _ in range(40))]
    texts = ["the same long beginning " * 5 + t if t and i % 3 else t for i, t in enumerate(texts)]
    rows = [(i, rng.choice(["en", "de", None]), t) for i, t in enumerate([*texts, *texts[:20], *texts[10:25]])]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)]
    least = {}
    for i, _, t in rows:
        least[t or ""] = min(i, least.get(t or "", i))
    failed = {}
    for i, part, t in rows:
        found = (t or "").split()
        checks = [len(found) < 200, len(set(found)) < len(found) / 2, 100 * sum("A" <= c <= "Z" for c in t or "") > 3 * len(t or ""), "#" in (t or ""), least[t or ""] < i]
        failed[i] = part or "", {name for name, f in zip("ABCDE", checks) if f}
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, x in labels if x}
    want, removed_by = {}, Counter()
    for part in {p for p, _ in failed.values()}:
        here = {i: f for i, (p, f) in failed.items() if p == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(here)
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in here[i]}
                left -= out
                removed_by[part, name] += len(out)
                failing = sum(name in f for f in here.values())
                want[part, order, step] = len(left), len(out), failing - len(out), sum(f == {name} for f in here.values()), len(out & good), len(out & toxic)
    want = {(p, o, s): (*v, removed_by[p, o[s - 1]]) for (p, o, s), v in want.items()}
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, lang string, text string, mask int").repartition(5)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.interactions(filter_audit.masks(docs), table)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want
    assert filter_audit.interactions(filter_audit.masks(docs.filter("false")), table).count() == 0


def test_filter_masks_of_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "en", "x"), (2, "en", "x"), (2, "en", "x"), (3, None, "x"), (None, None, None)], "doc_id long, lang string, text string")
    got = sorted(((r.doc_id, r.part, bool(r.mask & filter_audit.REPEATED), r.n) for r in filter_audit.masks(docs).collect()), key=str)
    assert got == [(2, "en", False, 2), (3, "", True, 1), (None, "", False, 1), (None, "en", False, 1)]


def test_batches_of_documents_are_handled_in_parts():
    batch = pd.DataFrame({"node": range(2_500)})
    cut = list(jaccard_join.parts(iter([batch, batch[:0], batch[:3]])))
    assert [len(part) for part in cut] == [1000, 1000, 500, 3]
    assert pd.concat(cut)["node"].tolist() == [*range(2_500), 0, 1, 2]
