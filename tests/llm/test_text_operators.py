"""Text operators against brute force, round trips and the tokenizer library, on small made-up tables."""

import os
import random
import re
import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm import (
    decontamination, exact_dedup, language_id, language_model, licenses, near_duplicates, packing, secret_scan, token_counts, toxicity)
from ordermart.sources.workspace import checkpoint_root

SCHEMA = "doc_id long, text string, length string, keys int"
# made-up rows: null id and text, empty text, repeated row, repeated id, very long text, clashing column names
ODD = [(1, None, "x", 1), (2, "", "x", 1), (3, "one  two\nthree", "x", 1), (3, "one  two\nthree", "x", 1),
       (4, "one two three", None, None), (4, "other words here", "y", 2), (None, "no id", "x", 1), (5, "word " * 30_000, "x", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_exact_copies(spark, odd):
    rows = exact_dedup.exact_copy_groups(odd).collect()
    assert len(rows) == len(ODD)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.doc_id in (3, 4)) == [
        (3, 3, 3, False), (3, 3, 3, True), (4, 3, 3, False), (4, 4, 1, True)]
    kept = exact_dedup.drop_exact_copies(odd)
    assert kept.columns == odd.columns and kept.count() == 5
    assert exact_dedup.exact_copy_groups(odd.limit(0)).count() == 0


def test_packing_places_every_piece_once(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(odd, path, size=64).collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = sum(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in ODD)
    assert sum(r.length for r in rows) == wanted
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for spans in filled.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 64 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(filled) <= -(-wanted // 64) + 1


def test_word_ids_equal_the_library():
    """Also for contractions, marks, special tokens and composed letters, and when kept words are let go."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordIds(file.read(), kept_words=50)
    rnd, letters = random.Random(1), "abcé ÉßÀ.,'!<|>?0 1\u0301\u0338\x01\x1c sdT-漢"
    # made-up texts
    texts = ["", " ", "dog'. don't. it's, 'tis' a..b", "a<|endoftext|>. <|ENDOFTEXT|> x<|y.", "3.14. Å. ﬁ, 가. a\x01b"]
    texts += ["".join(rnd.choice(letters) for _ in range(rnd.randrange(60))) for _ in range(2_000)]
    for start in range(0, len(texts), 100):
        part = texts[start : start + 100]
        expected = encoder.tokenizer.encode_batch(part, add_special_tokens=False)
        assert encoder.encode(part) == [np.array(e.ids, "<u4").tobytes() for e in expected]


def test_pattern_plan_uses_every_piece():
    counts = np.random.default_rng(1).integers(0, 50, 101)
    counts[0] = 0
    used = np.zeros_like(counts)
    for lengths, times in packing.plan_patterns(counts):
        assert sum(lengths) <= 100
        for length in lengths:
            used[length] += times
    assert (used == counts).all()


def test_prefix_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    library, pick = Tokenizer.from_file(path), random.Random(3)
    pieces = ["a", "the", " the", "é", "'re", "'", "  ", "\n", "\x1c", "\xa0", "12", "½", "中", "😀", "!", "<|endoftext|>", "<|end"]
    for _ in range(300):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(0, 8)))
        counts = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert counter.prefix_counts(text) == counts
        assert counter.count(text) == (counts[-1] if counts else 0)
        assert counter.longest_prefix(text, 3) == max((i + 1 for i, n in enumerate(counts) if n <= 3), default=0)


def test_benchmark_windows_equal_brute_force():
    pick = random.Random(5)
    for _ in range(500):
        words, window = [b"a", b"b", b"c"][: pick.randint(1, 3)], pick.randint(2, 4)
        items = [(str(i), [pick.choice(words) for _ in range(pick.randint(0, 8))]) for i in range(3)]
        doc = [pick.choice([*words, b"x"]) for _ in range(pick.randint(0, 25))]
        hit, names = set(), set()
        for name, item in items:
            for i in range(max(1, len(item) - window + 1)):
                part = item[i : i + window]
                for at in range(len(doc) - len(part) + 1):
                    if part and doc[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        names.add(name)
        spans, found = decontamination.ItemIndex(items, window).matches(doc)
        assert ({i for a, b in spans for i in range(a, b)}, found) == (hit, names)


def test_leaks_are_cut_or_dropped(spark):
    docs = spark.createDataFrame([(1, "Intro text. Red green, blue! The end", 7), (2, None, 8), (3, "red green blue", 9)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(1, "red green blue"), (2, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.decontaminate(docs, items, max_coverage=0.5).collect()}
    assert rows[1].text == "Intro text. The end" and rows[1].n_words == 7 and rows[2].text is None and 3 not in rows
    assert {r.doc_id for r in decontamination.decontaminate(docs, items, max_coverage=0.0).collect()} == {2}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_SETS", 12)  # so that clusters are divided around pivots
    pick = random.Random(9)
    base = [[f"w{pick.randrange(500)}" for _ in range(60)] for _ in range(3)]
    texts = [None, "", "one two", "one two"]
    for i in range(90):
        words = list(base[i % 3])
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(60)] = f"e{pick.randrange(9)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_dropping_near_duplicates_keeps_other_texts_of_an_id(spark):
    # made-up rows: two texts share an id, and one of them resembles an earlier text
    words = [f"w{i}" for i in range(80)]
    rows = [(1, " ".join(words), "x", 1), (2, " ".join(words + ["end"]), "x", 1), (2, "something else stands here under one id", None, 1),
            (3, None, "x", 1), (3, "", "x", 1), (None, " ".join(["start"] + words), "x", 1), (None, "no id and no copy", "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], *rows[2:5], rows[6]], key=repr)
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_free_their_disk(spark):
    """Tables of whole sets are gone once their successors are stored, and few bytes are shuffled for a part."""
    folder = Path(urlparse(checkpoint_root(spark)).path)
    before = set(folder.iterdir())
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i % 40, i % 40 + 50))) for i in range(80)], "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(docs).count() < 80
    stored = {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before}
    assert "ordermart-clusters" in stored
    assert not stored & {f"ordermart-{name}" for name in ("clustered-sets", "common-shingles", "linkable-sets", "linkable-parts", "narrowed-sets")}
    keys, nodes = np.arange(1000, dtype=np.int64) << 40, np.arange(1000, dtype=np.int64)
    assert near_duplicates.pack_parts(keys, nodes, 4).column("pairs").nbytes < 9 * 1000


def test_sets_of_one_brief_name_stay_together(spark):
    # made-up names: the lower halves of 5 and 5 + 2**32 are equal, and 7 and 8 share a part
    nodes = np.array([5, 5 + 2**32, 7, 8, 9], np.int64)
    parts = near_duplicates.pack_parts(np.array([1, 1, 2, 2, 3], np.int64), nodes, 2048).to_pylist()
    described = spark.createDataFrame([(n, [], 0, 1) for n in nodes.tolist()], "node long, peers array<long>, shared long, least long")
    rows = near_duplicates.clusters_of(described, spark.createDataFrame(parts, "part_group long, pairs binary")).collect()
    assert {(r.node, r.cluster) for r in rows} == {(5, 5), (5 + 2**32, 5), (7, 7), (8, 7)}


def test_secret_spans(spark):
    # made-up credentials
    texts = [None, "😀 password = 'aaaaaaaaa' token=abc", "AKIA" + "B" * 12 + " " + "0123456789abcdef" * 2, "password=token:abcdefghijk"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs, [0.0] * 128 * 128).collect()}
    assert found == {0: [], 1: [("assign", 2, 23)], 2: [("access", 0, 16), ("hex", 17, 49)], 3: []}


def test_places_of_matches_equal_plain_python(spark):
    """Also in a text of 5 MB with 100,000 identifiers, all made up."""
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefABCDEF0123456789_") for _ in range(pick.randint(16, 50)))
    texts = ["", "none", "😀" + word(), word() + "\n" + word(), " ".join(word() + " é " * pick.randint(0, 9) for _ in range(100_000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    started = time.monotonic()
    found = docs.select("doc_id", secret_scan.matches(docs.text, secret_scan.CANDIDATE).alias("m")).collect()
    assert time.monotonic() - started < 30
    for row in found:
        assert [tuple(m) for m in row.m] == [(m.start(), m.end(), m[0]) for m in re.finditer(secret_scan.CANDIDATE, texts[row.doc_id])]


def test_random_strings_score_above_words(spark):
    pick, letters = random.Random(2), "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    made_up = lambda: "".join(pick.choice(letters) for _ in range(24))
    word = lambda: "".join(pick.choice(["tion", "the", "ing", "er", "con"]) for _ in range(8))
    samples = spark.createDataFrame([(made_up(), True) for _ in range(200)] + [(word(), False) for _ in range(200)], "value string, random boolean")
    weights = secret_scan.fit_pair_weights(samples)
    held_out = spark.createDataFrame([(made_up(), True) for _ in range(50)] + [(word(), False) for _ in range(50)], "value string, random boolean")
    rows = held_out.select("random", (secret_scan.log_ratio(held_out.value, weights) > secret_scan.MIN_LOG_RATIO).alias("found")).collect()
    assert all(r.random == r.found for r in rows)


def test_licence_names_and_notices(spark):
    texts = ["MIT license, CC-BY; mit LICENSE", licenses.NOTICES[0][1].replace("redistribute it", "redistribute all of it"), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    rows = licenses.find_notices(docs).collect()
    assert sorted((r.label, r.start) for r in rows if r.phrase and r.key == 0) == [("cc-by", 2), ("mit", 0), ("mit", 4)]
    assert {r.label for r in rows if r.key == 1} == {"gpl"} and not [r for r in rows if r.key == 2]


def test_similar_licences_are_told_apart(spark):
    by, by_sa = (text for label, text in licenses.NOTICES if label in ("cc-by", "cc-by-sa"))
    # made-up texts
    wanted = {by: {"cc-by"}, by_sa: {"cc-by-sa"}, "Licensed under CC BY 4.0": {"cc-by"}, "version 4.0 4.0 4.0 4.0 of it": set(),
              f"{by}. {by_sa}": {"cc-by", "cc-by-sa"}, "Licensed under CC BY-NC 4.0 4.0 4.0": {"cc-by", "cc-by-nc"}}
    found = {text: set() for text in wanted}
    for row in licenses.find_notices(spark.createDataFrame(list(enumerate(wanted)), "key long, text string")).collect():
        found[list(wanted)[row.key]].add(row.label)
        assert row.share <= 1
    assert found == wanted


def test_languages_are_told_apart(spark):
    rows = [("en", "the thing that they think"), ("es", "la cosa que ellos llaman"), (None, "???")] * 20
    model = language_id.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.predict(["they think", "ellos llaman", "123", None, ""])[0] == ["en", "es", "und", "und", "und"]
    assert language_id.fit_languages(spark.createDataFrame([], "lang string, text string")) is None


def test_toxicity_of_unseen_texts(spark):
    pick = random.Random(4)
    plain = [f"{a}{b}" for a in ("tion", "ering", "con", "thal") for b in ("dor", "men", "lis", "var", "que")]
    text = lambda toxic: " ".join(pick.choice(plain) if not toxic or pick.random() < 0.9 else pick.choice(["wertzig", "blampfox"]) for _ in range(80))
    train = spark.createDataFrame([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "text string, toxic int")
    test = spark.createDataFrame([(text(i % 2 == 0), i % 2 == 0) for i in range(60)] + [(None, False), ("", False)], "text string, toxic boolean")
    scored = test.select("toxic", toxicity.fit_toxicity(train).score("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 60
    assert toxicity.fit_toxicity(train.limit(0)).saving == 0


def test_toxic_passage_in_a_long_text(spark):
    """Made-up words; a passage counts as much among many ordinary words as on its own."""
    pick = random.Random(4)
    plain = ["".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    text = lambda n, bad: " ".join([pick.choice(plain) for _ in range(n)] + [pick.choice(["wertzig", "blampfox"]) for _ in range(bad)])
    model = toxicity.fit_toxicity(spark.createDataFrame([(text(60, 8 * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)], "text string, toxic int"))
    test = spark.createDataFrame([(text(1_000, 8), True), (text(1_000, 0), False), (text(5, 4), True), (None, False)], "text string, toxic boolean")
    assert all((r.score >= 0.5) == r.toxic for r in test.select("toxic", model.score("text").alias("score")).collect())


def test_forward_recursion_equals_the_sum_over_paths():
    model = language_model.HiddenMarkov.initial(np.ones(5))
    codes = np.array([0, 3, 4, 2, 2])
    def paths(seq):
        state = model.start * model.emit[seq[0]]
        for code in seq[1:]:
            state = (state @ model.move) * model.emit[code]
        return np.log10(state.sum())
    found = model.log10_likelihoods(codes, np.array([2, 3]))
    assert np.allclose(found, [paths(codes[:2]), paths(codes[2:])])


def test_likelihoods_of_odd_rows(spark, odd):
    docs = odd.selectExpr("doc_id", "text", "coalesce(doc_id = 4, false) held_out")
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == len(ODD) and all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2)} == {1}
    assert len({r.train_tokens for r in rows}) == 1
    assert re.fullmatch(r"\d+", str(rows[0].train_tokens))


def test_rare_words_have_states_of_their_own(spark):
    """Words of equal ending and count, of which some follow a certain word and some each other."""
    # made-up texts; the first make a thousand other words more frequent
    rows = [(i, " ".join(f"word{j}" for j in range(1_000)), False) for i in range(40)]
    rows += [(100 + i, " ".join(f"{'left a' if i % 2 else 'b'}{j}xx" for j in range(20)), False) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    vocabulary = language_model.read_vocabulary(language_model.count_words(docs), 1_000)
    model = language_model.HiddenMarkov.initial(np.ones(language_model.OWN_CLASSES + language_model.ENDING_CLASSES))
    model.move[:] = 1 / 8
    model.move[0] = np.eye(8)[1]  # the first state comes before the second, and alone emits "left"
    model.emit[:] = 1e-3
    model.emit[:, 0] = 1e-9
    model.emit[vocabulary.words.index(b"left")] = np.eye(8)[0]
    found = language_model.word_states(language_model.encode(docs, vocabulary), model, vocabulary.classes()).filter("word is not null").collect()
    second = {bytes(r.word): r.s1 / r["count"] for r in found if bytes(r.word).endswith(b"xx")}
    assert len(second) == 40 and all(share > 0.99 if word[:1] == b"a" else share < 0.5 for word, share in second.items())
    scores = [{r.doc_id: r.score for r in language_model.score_texts(docs, n).collect()} for n in (1_000, 200_000)]
    assert max(abs(scores[0][i] - scores[1][i]) for i in scores[0]) < 1e-3
