"""Repeated passages, periodic runs and middles against brute force, on invented texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from decennial.llm import fill_in_middle as fim
from decennial.llm import periodic_runs, substring_dedup
from decennial.llm.common import WORD_BLOCK, word_blocks
from decennial.llm.notes import has_note, write_notes


def plain_kept(rows, window):
    """Words left in each document, by comparing every window with all smaller ids."""
    first = {}
    order = lambda i: (i is None, i or 0)
    for doc_id, text in rows:
        words = (text or "").split()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, order(doc_id)), order(doc_id))
    kept = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < order(doc_id):
                gone.update(range(at, at + window))
        kept.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return kept


@pytest.mark.parametrize("window", [1, 2, 7, 50])
def test_repeated_passages_equal_brute_force(spark, window):
    rng = random.Random(window)
    words = [f"w{i}" for i in range(400 if window > 1 else 900)]
    passages = [rng.choices(words, k=rng.choice((window, window + 1, 3 * window))) for _ in range(6)]
    rows = []
    for i in range(40):
        text = rng.choices(words, k=rng.randrange(120))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(passages)
        rows.append((i * 13 % 41, "  ".join(text) + "\n"))
    rows += [(50, rows[3][1]), (51, rows[3][1]), (51, rows[3][1]), (-4, rows[7][1]), (52, None), (53, ""), (54, " \t"),
             (None, rows[5][1]), (None, rows[5][1]), (None, None), (55, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit("other"))
    found = substring_dedup.drop_repeats(docs.repartition(3), ["doc_id", "_row"], window=window).drop("_row")
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_kept(rows, window), key=key)
    assert substring_dedup.drop_repeats(docs.limit(0), ["doc_id"], window=window).count() == 0


def plain_runs(words):
    """Every run, by comparing the words at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts():
    rng = random.Random(1)
    texts = []
    for _ in range(150):
        words = []
        while len(words) < rng.choice((5, 40, 200)):
            part = rng.choices("abc", k=rng.randrange(1, 24))
            words += (part * rng.randrange(1, 9))[:rng.randrange(1, 130)]
        texts.append(" ".join(words))
    return [*texts, None, "", " ", "a", "a " * 5, "a " * 6, "a\n" * 300, "a b " * 70 + "a", "x " + "a b c d e " * 40]


def test_runs_equal_brute_force(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs, ["doc_id"]).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs.find_runs(docs.limit(0), ["doc_id"]).count() == 0


def plain_middle(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_equal_the_plain_rule(spark):
    rng = random.Random(2)
    signs = ["word", "Ab", " ", "\n", "é", "漢", "😀", "1", "<", "P>", "<S", ">", "<M>", "ß", "́"]
    rows = [(i, "".join(rng.choices(signs, weights=[9] * 8 + [1] * 7, k=rng.choice((1, 5, 60, 900))))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "a" * 70000 + " b" * 3000 + "c" * 500 + "é" * 90), (1002, "again"), (-3, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit(0))
    made = fim.fill_in_middle(docs, ["doc_id", "text"])
    found = made.withColumn("restored", fim.restored(F.col("form"), F.col("output"))).collect()
    assert sorted((r.doc_id, r.units) for r in found) == sorted((i, plain_middle(i, t)[0]) for i, t in rows)
    for r in found:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_middle(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0


def test_long_texts_have_a_block_of_their_own():
    big = fim.BLOCK + 1
    assert list(fim._blocks([big, 5, big, 0, 7, 8])) == [slice(0, 1), slice(1, 2), slice(2, 3), slice(3, 6)]
    assert list(fim._blocks([0, 0])) == [slice(0, 2)] and list(fim._blocks([])) == []


def test_rank_index_is_exact():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 5000):
        offsets = np.cumsum(rng.choice([1, 2, 9, 4000], n, p=[.5, .3, .19, .01]))
        index = fim.fit_index(offsets)
        assert np.array_equal(index[np.arange(n)], offsets)
        assert len(index.first) < max(n / 4, 2)


def test_notes_are_found_at_their_rows(spark):
    from decennial.llm.common import with_row_ids
    rows = with_row_ids(spark.range(1000).repartition(7), "numbered")
    notes = write_notes(rows.where("id % 3 = 0").select("_row", "id"), "_row", "thirds")
    assert sorted(r.id for r in rows.where(has_note("_row", notes)).collect()) == list(range(0, 1000, 3))
    none = write_notes(rows.limit(0), "_row", "none")
    assert rows.where(~has_note("_row", none)).count() == 1000


def test_word_blocks_cover_long_texts():
    text = b" ab\t" * (WORD_BLOCK // 2) + b"x" * (2 * WORD_BLOCK) + b"\n end"
    blocks = list(word_blocks(text))
    assert len(blocks) > 2 and [w for block in blocks for w in block] == text.split()
    assert list(word_blocks(None)) == []
