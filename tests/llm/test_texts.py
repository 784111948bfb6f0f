"""Decontamination, packing, language model and classifiers on small invented texts."""

import random

import numpy as np
from tokenizers import Tokenizer

from decennial.llm import decontamination, language_model, packing, quality, toxicity

WORDS = [a + b + c for a in "ba ce di fo gu".split() for b in "lo mi ne ru sa".split() for c in "k n r".split()]


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(1)
    text = lambda n: rng.choices(WORDS, k=n)
    items = {i: text(n) for i, n in enumerate((12, 30, 64, 300))}
    edited = [w if k % 8 else "changed" for k, w in enumerate(items[2])]
    docs = {
        10: text(500), 11: text(200) + items[1] + text(90), 12: text(3) + edited, 13: text(40) + items[3][100:200],
        14: items[0], 15: text(100) + items[1][:8] + text(100), 16: [],
    }
    rows = [(i, " ".join(w).capitalize(), "s") for i, w in docs.items()] + [(17, None, "s"), (11, " ".join(docs[11]), "t")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    tests = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()] + [(9, None), (8, "")],
                                  "item_id long, text string")
    leaks = decontamination.find_leaks(frame, tests, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(11, 1), (12, 2), (13, 3), (14, 0)}
    exact = next(r for r in leaks if r.doc_id == 11)
    assert (exact.score, exact.first_word, exact.end_word) == (1.0, 200, 230)
    assert exact.passage.lower().split() == items[1]
    kept = decontamination.drop_contaminated(frame, tests)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [10, 15, 16, 17]
    assert decontamination.find_leaks(frame, tests.limit(0), ["doc_id"]).count() == 0


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    rng = random.Random(6)
    text = lambda n: rng.choices(WORDS, k=n)
    items = {i: text(n) for i, n in enumerate((64, 40, 10))}
    edited = lambda words: [w if k % 6 != 5 else "changed" for k, w in enumerate(words)]
    docs = [text(50) + copy + text(50) for words in items.values() for copy in (words, edited(words))]
    docs += [text(50) + items[0][:6] + text(50) for _ in range(30)]        # a phrase of the item, not the item
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    leaks = decontamination.find_leaks(frame, tests, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(0, 0), (1, 0), (2, 1), (3, 1), (4, 2), (5, 2)}


def test_stock_phrases_propose_few_pairs(spark):
    rng = random.Random(7)
    text = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(400)}" for _ in range(n)]
    phrase = "which of the following is true".split()
    items = [phrase + text(9) for _ in range(200)]
    docs = [text(40) + phrase + text(40) for _ in range(1000)]
    # An edited copy whose only unbroken run of five words is the phrase.
    docs += [text(30) + [w if k % 4 or k < 6 else "changed" for k, w in enumerate(items[5])] + text(30), items[9]]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert decontamination.proposed_pairs(frame, tests, ["doc_id"]).count() < 5000      # of 200,400 that share the phrase
    leaks = decontamination.find_leaks(frame, tests, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1000, 5), (1001, 9)}


def test_alignment_equals_the_plain_recurrence():
    rng = random.Random(2)
    for _ in range(30):
        a, b = ([rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        h = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(len(a)):
            for j in range(len(b)):
                h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[i] == b[j] else -0.5), h[i, j + 1] - 0.5, h[i + 1, j] - 0.5)
        assert decontamination.align(a, b)[0] == h.max() / len(a)


def test_pieces_fill_sequences_without_gaps(spark, tokenizer):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(400))) for _ in range(60)]
    texts += [None, "", "Größe\n\n 12,5 <|endoftext|> it's", texts[0], texts[0]]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    pieces = packing.token_pieces(frame, packing.Encoder(tokenizer), 1, ["doc_id"], size=64)
    rows = packing.pack(pieces, 64).collect()
    library = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == list(range(0, len(ids), 64))
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        ends = [0, *np.cumsum([length for _, length in sorted(placed)]).tolist()]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total / 64 * 1.05 + 1
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_language_model_counts_and_gain(spark):
    rng = random.Random(4)
    # Two invented languages: the words before tell which one comes next.
    texts = [" ".join(rng.choices(WORDS[:30] if i % 2 else [w[::-1] for w in WORDS], k=80)) for i in range(3100)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", "never seen"])],
                                  "id long, text string").coalesce(1)
    model = language_model.train(frame.where("id < 3000"))
    rows = {r.id: r for r in language_model.score(frame, model, ["id"]).collect()}
    assert model.tokens == 3000 * 81 and len(rows) == 3103
    assert (rows[3100].n_tokens, rows[3101].n_known, rows[3102].n_tokens, rows[3102].n_known) == (1, 1, 3, 1)
    assert rows[3100].score == rows[3101].score
    assert sum(rows[i].score - rows[i].base_score for i in range(3000, 3100)) / 8100 > 0.1
    empty = language_model.train(frame.limit(0))
    assert all(np.isfinite(r.score) for r in language_model.score(frame, empty, ["id"]).collect())


def test_group_probabilities_add_up():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(language_model.LEVELS, language_model.ROWS, language_model.CLASSES)).astype(np.float32)
    groups = np.arange(language_model.GROUPS, dtype=np.uint64)
    context = np.array([3, 9], np.uint64)
    scores = [language_model.group_scores(weights, np.append(context, g), np.zeros(3, int))[-1] for g in groups]
    assert abs(np.sum(10.0 ** np.array(scores)) - 1) < 1e-4


def test_the_word_before_tells_the_next_one(spark):
    rng = random.Random(8)
    # Made-up words with one ending, each always followed by its own partner: only whole words tell.
    pairs = [(f"{i:03d}first", f"{i * 7 % 500:03d}later") for i in range(40)]
    ordered = [" ".join(w for pair in rng.choices(pairs, k=40) for w in pair) for _ in range(1000)]
    mixed = [" ".join(f"{rng.choice(pairs)[0]} {rng.choice(pairs)[1]}" for _ in range(40)) for _ in range(100)]
    frame = spark.createDataFrame(list(enumerate([*ordered, *mixed])), "id long, text string").coalesce(1)
    model = language_model.train(frame.where("id < 900"))
    found = {r.id: r for r in language_model.score(frame.where("id >= 900"), model, ["id"]).collect()}
    gain = sum(found[i].score for i in range(900, 1000)) - sum(found[i].score for i in range(1000, 1100))
    assert gain / (100 * 40) > 0.5


def test_grades_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = rng.choices(WORDS, k=60)
        good, toxic = i % 4 > 0, i % 5 == 0
        if not good:
            words = [w.upper() + "!!" for w in words]
        if toxic:
            words[10:10] = ["meanword" + "x" * (i % 2), "nastyword"]       # invented insults
        rows.append((i, " ".join(words), int(good), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = frame.where("doc_id < 400").drop("text")
    odd = frame.union(spark.createDataFrame([(None, None, None, None), (1000, "", 1, 0)], frame.schema))
    grades = quality.train(frame, labels, "quality", 2)
    kept = {r.doc_id for r in quality.keep_good(odd, grades).collect()}
    assert sum((r[0] in kept) == (r[2] == 1) for r in rows[400:]) >= 190
    model = toxicity.train(frame, labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(odd, model, ["doc_id"]).collect()}
    assert sum((scores[r[0]] >= 0.5) == (r[3] == 1) for r in rows[400:]) >= 190
    assert 0 <= scores[None] <= 1 and scores[None] == scores[1000]


def test_real_words_are_likelier_than_nonsense(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{i % 7}" for i, (a, b) in enumerate((a, b) for a in WORDS for b in WORDS)]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=60)) for _ in range(450)]
    nonsense = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(60)) for _ in range(50)]
    frame = spark.createDataFrame(list(enumerate([*texts, *nonsense])), "id long, text string")
    model = language_model.train(frame.where("id < 400"))
    found = {r.id: r.score for r in language_model.score(frame.where("id >= 400"), model, ["id"]).collect()}
    assert sum(found[i] for i in range(400, 450)) > sum(found[i] for i in range(450, 500)) + 50 * 60 * 0.5


def test_long_white_space_has_the_tokenizers_ids(tokenizer):
    text = "one" + " " * 1_000_000 + "two"
    assert packing.Encoder(tokenizer)(text) == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def test_long_texts_are_scored_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(rng.normal(size=1 << toxicity.BUCKET_BITS), 0.5)
    texts = [toxicity.normalised(" ".join(random.Random(n).choices(WORDS, k=n)).encode()) for n in (0, 1, 60, 3000)]
    whole = [model.best_window(t) for t in texts]
    monkeypatch.setattr(toxicity, "PART", 3 * toxicity.STEP)
    assert [model.best_window(t) for t in texts] == whole
