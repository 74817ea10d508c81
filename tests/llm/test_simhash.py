import random

import numpy as np
import xxhash

from stationstats.llm.graph import connected_components
from stationstats.llm.simhash import covering_masks, fingerprint, near, near_in_large, simhash_components


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, values, radius):
    label = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return [label[i] for i in range(len(ids))]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", " \n", "One", "É É one Two three", "a b c d e f g a b c d", "x y z\x0bq r s t u"):
        assert fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text, 4)


def test_masks_cover_every_pair_within_the_radius():
    rnd = random.Random(5)
    for radius in (1, 4):
        masks = covering_masks(radius)
        for _ in range(3000):
            differ = sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, radius)))
            assert any(differ & mask == 0 for mask in masks)


def test_large_groups_lose_no_link():
    rnd = random.Random(6)
    centres = [rnd.getrandbits(64) for _ in range(30)]
    values = np.unique(np.array([rnd.choice(centres) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for _ in range(700)], np.uint64))

    def parts(stars):
        root = {int(v): int(v) for v in values}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for members, centre in stars:
            for m in members:
                root[find(int(m))] = find(int(centre))
        groups = {}
        for v in root:
            groups.setdefault(find(v), set()).add(v)
        return sorted(map(sorted, groups.values()))

    assert parts(near(values, 4)) == parts(near_in_large(values, 4))


def test_components_match_brute_force(spark):
    rnd = random.Random(7)
    base = [[f"w{rnd.randrange(500)}" for _ in range(rnd.choice([3, 40, 300]))] for _ in range(25)]
    texts = [None, "", " ", "\n", "one", "one"]
    for _ in range(120):
        words = list(rnd.choice(base))
        for _ in range(rnd.randrange(4)):
            words[rnd.randrange(len(words))] = f"v{rnd.randrange(500)}"
        texts.append(" ".join(words))
    ids = rnd.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in zip(ids, texts)], "doc_id long, text string, root double")
    out = simhash_components(docs, shingle=4, radius=4)
    assert out.columns == ["doc_id", "root", "fingerprint", "component_id"]
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in out.collect()}
    prints = [plain_fingerprint(t, 4) for t in texts]
    want = dict(zip(ids, zip(prints, plain_components(ids, prints, 4))))
    assert got == want
    assert len(set(c for _, c in want.values())) < len(texts)
    assert simhash_components(docs.limit(0), shingle=4, radius=4).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id a", "id - 1 b").union(spark.createDataFrame([(900, 950), (5, 5), (None, 3)], "a long, b long"))
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 900: 900, 950: 900}
