"""SimHash, components and fingerprints against brute force, on invented texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from decennial.llm import fingerprints, simhash
from decennial.llm.components import component_of

WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "lo mi ne ru sa ta".split()]


def texts(seed=3):
    rng = random.Random(seed)
    out = []
    for _ in range(25):
        words = rng.choices(WORDS, k=rng.choice((2, 8, 60, 300)))
        out.append(" ".join(words))
        edited = list(words)
        edited[rng.randrange(len(edited))] = "other"
        out.append(" ".join(edited))
    return [*out, out[4], out[4].upper(), None, "", "   ", "one"]


def plain_fingerprint(text):
    words = (text or "").lower().split()
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_groups_equal_brute_force(spark):
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.duplicate_groups(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_pairs_equal_brute_force_for_every_distance(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    numbers = base + [b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(1, 6))) for b in base for _ in range(5)]
    signed = [n - (1 << 64) if n >> 63 else n for n in set(numbers)]
    prints = spark.createDataFrame([(n,) for n in signed], "fingerprint long")
    for most in (0, 1, 2, 3):
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert {tuple(r) for r in simhash.near_pairs(prints, most).collect()} == expected
    with pytest.raises(ValueError):
        simhash.near_pairs(prints, 4)


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rows = [(None, "same text here", 1), (5, "same text here", 2), (5, "same text here", 3), (None, None, 4), (None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 2 and {r[0] for r in kept} == {5, None}
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, n) for n in range(101, 140)] + [(200, 200)]
    found = {r.node: r.component for r in component_of(spark.createDataFrame(pairs, "a long, b long"), "test").collect()}
    assert found == {n: 1 for n in range(1, 61)} | {n: 100 for n in range(100, 140)}


def test_likeness_estimates_generalised_jaccard(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(60):
        a = rng.choices(WORDS, weights=range(1, 37), k=400)
        b = a[:rng.randrange(400)] + rng.choices(WORDS + ["new" + w for w in WORDS], k=200)
        pairs.append((" ".join(a), " ".join(b)))
    frame = spark.createDataFrame(pairs, "a string, b string").select(
        "*", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("l"))
    errors = []
    for r in frame.collect():
        a, b = Counter(r.a.split()), Counter(r.b.split())
        errors.append(r.l - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.05 and max(map(abs, errors)) < 0.25


def test_odd_texts_have_fingerprints(spark):
    frame = spark.createDataFrame([(None, ""), ("A b", "a  B\n"), ("a", None)], "a string, b string")
    prints = [fingerprints.fingerprint(F.col(c)) for c in "ab"]
    assert [r[0] for r in frame.select(fingerprints.likeness(*prints)).collect()] == [1.0, 1.0, 0.0]


def test_next_document_by_descending_id(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 3)
    ids = [1, 2, 3, 50, 51, 52, 53, 900, 901, 5000]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, "doc_id", "text", {}).collect()}
    assert found == {i: f"t{ids[k - 1]}" for k, i in enumerate(ids)}
    ends = docs.union(spark.createDataFrame([(-9 * 10 ** 18, "low"), (9 * 10 ** 18, "high")], docs.schema))
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(ends, "doc_id", "text", {}).collect()}
    assert (found[9 * 10 ** 18], found[1], found[-9 * 10 ** 18]) == ("t5000", "low", "high")
    one = fingerprints.with_next(docs.limit(1), "doc_id", "text", {}).collect()
    assert [r.next_text for r in one] == ["t1"]
    assert fingerprints.with_next(docs.limit(0), "doc_id", "text", {}).count() == 0
