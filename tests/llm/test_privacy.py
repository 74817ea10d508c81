import random
import re
import time

from stationstats.llm import privacy
from stationstats.llm.privacy import KINDS, remove_personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for i, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                "card": 12 <= len(digits) <= 19 and plain_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), i, m.end()))
    return sorted(out)


def test_spans_match_the_plain_patterns(spark):
    # Addresses and numbers are made up for the test.
    rnd = random.Random(8)
    bits = ["a", "b.c", "@", "x@y.z", "@d.e", ".", "..", "-", "_", "é", "🎉", " ", "  ", "\n", "1", "12", "255", "256", "007", "1.2.3.4", "+1 (555) 010-9999",
            "+", "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "0" * 12, "%", "(", "mail@site.example", "+49 30 123456", "300.1.1.1"]
    texts = [None, "", "a@b", "1 2", "x" * 200_000, "1 " * 60_000, "a.b@c.d " * 700, "a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8.9"]
    texts += ["".join(rnd.choice(bits) for _ in range(rnd.randrange(30))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    out = remove_personal_data(docs)
    assert out.columns == ["doc_id", "text", "spans"]
    for r in out.collect():
        text, want = texts[r["doc_id"]] or "", plain_spans(texts[r["doc_id"]])
        assert [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 4] == want, text[:200]
        clean, at = "", 0
        for s in r["spans"]:
            clean += text[at:s["start"]] + f"<{KINDS[s['kind']]}>" if s["start"] >= at else ""
            at = max(at, s["end"])
        assert r["text"] == clean + text[at:]
    assert remove_personal_data(docs.limit(0)).collect() == []


def test_words_that_give_an_entity_away_go(spark):
    # People and addresses are made up for the test.
    rnd = random.Random(9)
    filler = [f"word{i}" for i in range(40)]

    def around(middle):
        return " ".join(rnd.choices(filler, k=12) + [middle] + rnd.choices(filler, k=12))

    texts = [around("write to Quillfeather at q@site.example today") for _ in range(12)]
    texts += [around(f"write to nobody at u{i}@site.example today") for i in range(300)] + [around("plain") for _ in range(300)]
    out = remove_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in out:
        terms = [s["value"] for s in r["spans"] if s["kind"] == KINDS.index("term")]
        assert terms == (["Quillfeather"] if r["doc_id"] < 12 else [])
        assert r["doc_id"] < 312 or r["text"] == texts[r["doc_id"]]


def test_words_that_give_an_entity_away_go_from_texts_without_it(spark):
    # People and addresses are made up for the test.
    rnd = random.Random(10)
    filler = [f"word{i}" for i in range(40)]

    def around(middle):
        return " ".join(rnd.choices(filler, k=12) + [middle] + rnd.choices(filler, k=12))

    texts = [around("write to Quillfeather at q@site.example today") for _ in range(12)]
    texts += [around("we met Quillfeather")] + [around("write to nobody at all today") for _ in range(300)]
    out = remove_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    clean = {r["doc_id"]: r["text"] for r in out}
    assert clean[12] == texts[12].replace("Quillfeather", "<term>")


def cleaned(spark, texts):
    rows = remove_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r["doc_id"]: r["text"] for r in rows}


def test_copies_and_signatures_do_not_hide_revealing_words(spark):
    # People and addresses are made up for the test.
    rnd = random.Random(11)

    def prose():
        return " ".join(f"word{rnd.randrange(60)}" for _ in range(30))

    signature = "\nQuillfeather\nq@site.example"
    texts = [prose() + signature for _ in range(8)] + ["Quillfeather " + prose()] * 200 + [prose() for _ in range(400)]
    out = cleaned(spark, texts)
    assert all("Quillfeather" not in text for text in out.values())
    # Near copies show nothing: their words meet the address once.
    long = [f"rare{i}" for i in range(200)]
    copies = [" ".join([*long[:i], "changed", *long[i + 1:], "r@site.example"]) for i in range(30)]
    out = cleaned(spark, copies + [prose() for _ in range(400)])
    assert all("<term>" not in text for text in out.values())


def test_rare_entities_are_judged_by_what_they_share(spark):
    # People and addresses are made up for the test.
    rnd = random.Random(12)

    def prose():
        return " ".join(f"word{rnd.randrange(60)}" for _ in range(30))

    texts = [f"Ox {prose()} {prose()} {prose()} ask u{i}{i}@ox.example" for i in range(10)] + [f"ask {prose()}" for _ in range(400)]
    out = cleaned(spark, texts)
    assert all(out[i].startswith("<term> word") and out[i].endswith(" ask <email>") for i in range(10))


def test_more_terms_than_are_listed_give_the_same(spark, monkeypatch):
    # People and addresses are made up for the test.
    texts = [f"{'Quillfeather' if i < 9 else 'nobody'} word{i % 7} at {'q' if i < 9 else i}@site{i}.example" for i in range(200)]
    listed = cleaned(spark, texts)
    monkeypatch.setattr(privacy, "MAX_LISTED", 0)
    assert cleaned(spark, texts) == listed
    assert "<term>" in listed[0]


def test_a_text_with_very_many_addresses_takes_seconds(spark):
    # Addresses are made up for the test.
    start = time.monotonic()
    out = cleaned(spark, [" ".join(f"to u{i}@site.example" for i in range(40_000))])
    assert out[0] == " ".join(["to <email>"] * 40_000)
    assert time.monotonic() - start < 30
