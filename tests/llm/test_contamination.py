import random
import re

from stationstats.llm.contamination import WINDOW, find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shared(text, items):
    """Brute force: each window of each item at each place of the text."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        size = min(WINDOW, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(own), len(hit), found - {"None"}


def test_matches_brute_force(spark):
    rnd = random.Random(12)

    def text(n):
        return " ".join(rnd.choice(["né", "An", "word", "tail,", "7", "ö-x"]) + rnd.choice("abc") for _ in range(n))

    common = text(12)
    items = [(i, text(rnd.randrange(8, 40))) for i in range(20)] + [(20 + i, f"{common} {text(9)}") for i in range(9)]
    items += [(90, "three short Words"), (91, "one"), (92, ""), (93, None), (None, text(15)), (1, "repeated id that has seven words"), (94, "x" * 3000)]
    items.append(items[0])
    docs = [None, "", "?!", "one", "ONE two", "x" * 3000, "a three, short\nwords b", common]
    for _ in range(80):
        _, item = rnd.choice(items)
        part = (item or "").split(" ")
        docs.append(" ".join([text(rnd.randrange(30)), *part[rnd.randrange(4):][:rnd.choice([9, 10, 11, 60])], rnd.choice(["", text(9), common])]))
    docs += docs[-2:]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, found string").repartition(3)
    out, sets = find_items(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert out.columns == ["doc_id", "n_words", "n_hit", "passages", "found"]
    listed = {r["found"]: set(r["items"]) for r in sets.collect()}
    rows = {r["doc_id"]: r for r in out.collect()}
    for i, t in enumerate(docs):
        r = rows[i]
        assert (r["n_words"], r["n_hit"], listed.get(r["found"], set())) == shared(t, items), i
        own = words(t)
        assert all(p["first_word"] + p["size"] <= len(own) for p in r["passages"])
    assert len(rows) == len(docs) and any(r["n_hit"] for r in rows.values())


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_items(docs, items.limit(0))[0].collect() == [(1, 2, 0, [], None)]
    assert find_items(docs.limit(0), items)[0].collect() == []
