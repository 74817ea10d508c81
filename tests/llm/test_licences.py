import math
import random
import re

from stationstats.llm.licences import AGREE, MIN_SCORE, NOTICES, PHRASES, RAREST, Template, find_licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_phrases_match_brute_force(spark):
    rnd = random.Random(3)
    pool = ["CC", "by", "By-NC", "general", "General Public", "license", "LICENSE.", "all", "rights", "all rights reserved",
            "reserved!", "é", "cc\nby", "ÉCC", "x_y", "general public license"]
    texts = [None, "", "...", "cc", "cc by", "BY CC", "all rights", "reserved", "all rights reserved all rights reserved"]
    texts += [rnd.choice([" ", "-", "\n"]).join(rnd.choice(pool) for _ in range(rnd.randrange(40))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, licences int")
    out = find_licences(docs)
    assert out.columns == ["doc_id", "text", "n_words", "licences"]
    for r in out.collect():
        words = words_of(texts[r["doc_id"]])
        want = sorted((i, t.label) for t in PHRASES for i in range(len(words)) if words[i:i + len(t.words.split())] == t.words.split())
        assert r["n_words"] == len(words)
        assert [(m["first_word"], m["label"]) for m in r["licences"] if m["is_phrase"]] == want, texts[r["doc_id"]]
        assert all(0 < m["score"] <= 1 for m in r["licences"])
    assert find_licences(docs.limit(0)).collect() == []


def test_notices_are_found_with_small_changes(spark):
    texts = {
        "mit": "x\nPermission is hereby granted, free of charge, to any one obtaining a copy of this software and associated documentation files",
        "apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
        "": "the apache people had a license to use version 3 of it",
    }
    docs = spark.createDataFrame([(k, v) for k, v in texts.items()], "want string, text string").coalesce(1)
    for r in find_licences(docs).collect():
        assert {m["label"] for m in r["licences"] if not m["is_phrase"]} == ({r["want"]} if r["want"] else set())


def places_by_trying_all(words, templates):
    """Every template tried at every start, also before the first word."""
    held = {w: sum(w in t.words.split() for t in templates) for t in templates for w in t.words.split()}
    for t in templates:
        wanted, phrase = t.words.split(), t.phrase.split()
        weight = [math.log((1 + len(templates)) / held[w]) for w in wanted]
        rare = sorted(range(len(wanted)), key=lambda i: (held[wanted[i]], -len(wanted[i]), i))[:RAREST]
        at = next(i for i in range(len(wanted)) if wanted[i:i + len(phrase)] == phrase)
        for start in range(-len(wanted), len(words)):
            equal = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(wanted)]
            score = sum(w for w, e in zip(weight, equal) if e) / sum(weight)
            if sum(equal[i] for i in rare) >= AGREE * len(rare) and all(equal[at:at + len(phrase)]) and score >= MIN_SCORE:
                yield max(0, start), t.label


def test_notices_equal_trying_every_start(spark):
    rnd = random.Random(5)
    templates = PHRASES + NOTICES
    texts = [t.words for t in templates]
    for _ in range(300):
        words = []
        for t in rnd.choices(templates, k=rnd.randrange(1, 4)):
            part = t.words.split()[rnd.choice([0, 0, 1, 3]):]
            words += [w if rnd.random() > 0.05 else "other" for w in part] + ["and"] * rnd.randrange(3)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    found = {r["doc_id"]: [(m["first_word"], m["label"]) for m in r["licences"]] for r in find_licences(docs).collect()}
    assert found == {i: sorted(places_by_trying_all(t.split(), templates)) for i, t in enumerate(texts)}
    # Each notice is found by its own words.
    assert all(t.label in {label for _, label in found[i]} for i, t in enumerate(templates))


def test_a_phrase_word_may_stand_earlier_in_the_template(spark):
    made = (Template("x", "free for all who are free to share", "free to share"),)
    docs = spark.createDataFrame([(1, "a b"), (2, "for all who are free to share"), (3, None)], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: [tuple(m)[:2] for m in r["licences"]] for r in find_licences(docs, made).collect()}
    assert found == {1: [], 2: [("x", 0)], 3: []}
