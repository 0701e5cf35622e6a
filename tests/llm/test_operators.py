"""Each text operator against a brute-force version, on rows made up for the test.

The rows hold NULL, empty and blank texts, repeated rows and ids, a long text
and columns whose names clash with those of the results.
"""

import random
import re
from collections import Counter

import pytest

from clearwell.llm import compression_rules, decontamination, html_extraction, language_id, license_scan, line_dedup, minhash_dedup, toxicity
from clearwell.llm.compression_classifier import score_quality
from clearwell.llm.links import classes
from corpus_pipeline import drop_repeated_lines

SCHEMA = "doc_id long, text string, row long, w string, id long, n_words int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "Zé") for b in ("n", "st", "r", "lla", "ck", "dor")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = sentence(rng, 120)
    near = [" ".join(w if rng.random() > k / 100 else "changed" for w in base.split()) for k in (0, 1, 3, 6, 9, 12, 20)]
    odd = [None, "", "  \n ", "one", "one", "ONE", "!!!", sentence(rng, 9000)]
    return near + odd + [sentence(rng, rng.randint(1, 60)) for _ in range(25)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def groups(sets, similar):
    root = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                if root[a] != root[b] and similar(sets[a], sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_are_the_classes_of_all_pairs(documents, texts, words):
    def shingles(text):
        w = [x.lower() for x in (text or "").split()]
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    want = groups([shingles(t) for t in texts], lambda a, b: bool(a and b) and 100 * len(a & b) >= 80 * len(a | b))
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(documents, words).collect()}
    assert [found[i].component_id for i in range(len(texts))] == want
    assert [found[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_no_document_gives_no_row(documents):
    none = documents.where("doc_id < 0")
    assert minhash_dedup.near_duplicates(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert compression_rules.measure_documents(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0


def test_classes_reach_along_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(20, 21)], "a long, b long")
    assert {r["id"]: r["class"] for r in classes(links).collect()} == dict.fromkeys(range(1, 10), 1) | {20: 20, 21: 20}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_is_that_of_every_window(spark, documents, texts):
    items = [(1, " ".join(texts[0].split()[20:45])), (2, "ONE"), (3, None), (4, " ".join(texts[14].split()[500:512])), (4, "?"), (None, "changed")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    found = {r.doc_id: r for r in decontamination.find_contamination(documents, benchmark).select("*", decontamination.words_hit(decontamination.F.col("hits")).alias("n_hit")).collect()}
    for i, text in enumerate(texts):
        w = words_of(text)
        hit = {k for size in {len(x) for x in windows} for s in range(len(w) - size + 1) if tuple(w[s : s + size]) in windows for k in range(s, s + size)}
        assert (found[i].n_words, found[i].n_hit) == (len(w), len(hit))
    clean = {r.doc_id for r in decontamination.remove_contaminated(documents, benchmark).collect()}
    assert clean == {i for i in found if not found[i].hits}


def test_license_phrases_and_notices(spark):
    rows = ["The MIT\nLicense, and the mit license.", "all rights, reserved", "Licensed under CC BY-NC 4.0", None, "", "a general public licence"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    found = {r.doc_id: ([p.start for p in r.places], {n.label for n in r.notices}) for r in found.collect()}
    assert found[0][0] == [1, 5]
    assert found[1] == ([], {"all-rights-reserved"})
    assert "cc-by-nc" in found[2][1]
    assert found[3] == found[4] == found[5] == ([], set())


def test_license_notices_wrapped_over_lines_are_found(spark):
    rows = [
        "Copyright\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\")",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:",
        "All\nrights reserved", "all of them\nhave rights that are\nreserved"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert {r.doc_id: {n.label for n in r.notices} for r in found.collect()} == {0: {"mit"}, 1: {"bsd"}, 2: {"all-rights-reserved"}, 3: set()}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_lines_equal_all_pairs():
    rng = random.Random(3)
    lines = ["".join(rng.choice("abc") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    a, b = map(line_dedup.np.array, zip(*((i, j) for i in range(60) for j in range(i))))
    want = [edits(lines[i], lines[j]) <= 2 for i, j in zip(a, b)]
    assert line_dedup.near(lines, a, b).tolist() == want
    keys, own = zip(*[line_dedup.Lines(t, 1).segments() for t in lines])
    own = [set(k[o, 0].tolist()) for k, o in zip(keys, own)]
    keys = [set(k[:, 0].tolist()) for k in keys]
    assert all(own[i] & keys[j] or keys[i] & own[j] for i, j, near in zip(a, b, want) if near)


def test_line_dedup_equals_comparing_all_lines(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choice("abcde ") for _ in range(rng.randint(38, 60))).strip() for _ in range(12)]
    def changed(line):
        line = list(line)
        for _ in range(rng.randint(0, 3)):
            line[rng.randrange(len(line))] = rng.choice(["", "x", "yz", "b"])
        return "".join(line)
    texts = ["\n".join(changed(rng.choice(bases)) if rng.random() < 0.8 else rng.choice(["", "a", "a b"]) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    places = [(doc, number, line.strip()) for doc, text in enumerate(texts) for number, line in enumerate(text.split("\n")) if line.strip()]
    alike = lambda a, b: a == b or min(len(a), len(b)) >= line_dedup.SHORTEST and edits(a, b) <= 2
    root = groups([line for _, _, line in places], alike)
    want = {}
    for i, (doc, number, _) in enumerate(places):
        if root[i] != i:
            want.setdefault(doc, set()).add(number)
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    assert {r.doc_id: set(r.repeats) for r in found.collect()} == want


def test_only_the_first_of_near_lines_stays(spark):
    line = "This line of more than forty characters stands in many places."
    rows = [(1, f"first\n{line}\nend", "a"), (2, f" {line.replace('many', 'mny')} \nown", "b"), (3, None, "c"), (4, "", "d"), (5, "short\nshort", "e"), (6, f"{line}\n{line}", "f")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, repeats_of string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: rows[0][1], 2: "own", 3: None, 4: "", 5: "short", 6: ""}


def test_equal_lines_of_any_length_go(spark):
    text = "Ha!\n\nA line of more than forty characters, as most lines are.\n\nSo be it."
    rows = [(1, text), (2, text), (3, "So be it\nHa! "), (4, "\n\n")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in out.collect()} == {1: (text, 0), 2: ("\n", 3), 3: ("So be it", 1), 4: ("\n\n", 0)}


def test_copies_of_a_line_meet_others_once(spark, monkeypatch):
    met, meeting = [], line_dedup._meeting
    def counted(keys):
        found = meeting(keys)
        met.append((found.count(), found.distinct().count()))
        return found
    monkeypatch.setattr(line_dedup, "_meeting", counted)
    line = "This line of more than forty characters stands in many places."
    rows = spark.createDataFrame([(i, line) for i in range(50)] + [(50, line + "!")], "doc_id long, text string").repartition(9)
    assert {r.doc_id for r in line_dedup.repeated_lines(rows).collect()} == set(range(1, 51))
    assert met[0][0] == met[0][1]


def test_a_copy_with_blank_lines_leaves_nothing(spark):
    text = "One paragraph.\n\nAnother one.\n\u00a0\nThe last one."
    rows = spark.createDataFrame([(1, text), (2, text), (3, " \n"), (4, None)], "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(spark, rows, "").collect()} == {1, 3, 4}


def test_toxic_words_are_found_in_disguise():
    clean = ["a fine day with friends"] * 30
    lexicon, curve = toxicity.train([f"you are a {w} again" for w in ("idiot", "scum", "glorph") for _ in range(8)], clean)
    score = lambda text: toxicity.logistic(curve, toxicity.features(text, lexicon))
    assert min(score("such an 1d10t"), score("an іdіоt"), score("GLORPH!")) > 0.5  # made up
    assert max(score(None), score(""), score("take out the trash can"), score("a fine day")) < 0.5


def test_repeated_words_equal_a_brute_force_count():
    rng = random.Random(9)
    for size in range(45):
        words = [rng.choice([b"a", b"b"]) for _ in range(size)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(size - 7))
        want = {k for i in range(size - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        assert compression_rules.repeated_words(words) == len(want)


def test_repetition_falls_out_of_its_band():
    assert not compression_rules.measure("again and " * 300)[-1]
    rng = random.Random(1)
    varied = " ".join(sentence(rng, 2).replace(" ", "") for _ in range(300))
    assert compression_rules.measure(varied)[-1]
    assert compression_rules.measure(None) == compression_rules.measure("")


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(4)
    good = [(i, sentence(rng, 150), 1) for i in range(60)]
    bad = [(100 + i, " | ".join(sentence(rng, 150).upper().split()), 0) for i in range(60)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    fresh = spark.createDataFrame([(1, sentence(rng, 150)), (2, " | ".join(sentence(rng, 150).upper().split())), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_quality(fresh, labelled).collect()}
    assert score[1] > 0.7 > 0.3 > score[2]
    assert score[3] == score[4] and 0 <= score[3] <= 1


def test_languages_are_told_apart():
    samples = (("aa", "the cat and the dog went over the hill with the others " * 20), ("bb", "die katze und der hund gingen mit den anderen ueber den berg " * 20))
    found = language_id.predict(["the dog and the cat", "der hund und die katze", None, "", "12 !", "the dog " * 2000], samples)
    assert [lang for lang, _ in found] == ["aa", "bb", "und", "und", "und", "aa"]


def test_main_text_leaves_out_what_is_around_it():
    page = (
        '<nav><ul><li><a href="/">Home</a></li></ul></nav><script>var x = "<p>no</p>";</script><article><h1>A &amp; B</h1><p>First\n  part<br>here.'
        '<p>Second.</p><div class="advert">Buy</div></article><div class="comments"><p>I like it</p></div><footer>Small print</footer>')
    weights = html_extraction.default_weights()
    assert html_extraction.main_text(page, weights) == "A & B\n\nFirst part here.\n\nSecond."
    assert html_extraction.main_text(None, weights) == html_extraction.main_text("", weights) == ""


def test_hidden_elements_hide_only_their_own_text():
    page = (
        '<article><p>Before <svg class="a>b" width="1"/>one <video-player>two</video-player> <button-group>three</button-group> <svg><text>no</text></svg>'
        '<math><mi>x</mi><mo>=</mo><mn>4</mn><annotation encoding="tex">no</annotation></math> after.</p><p>The last paragraph.</p></article>')
    assert html_extraction.main_text(page, html_extraction.default_weights()) == "Before one two three x=4 after.\n\nThe last paragraph."
