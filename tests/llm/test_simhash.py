"""SimHash fingerprints and near-duplicate groups against plain Python."""

from __future__ import annotations

import random
import re

import xxhash

from plumbline.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash_near_duplicates


def fingerprint(text: str | None, n: int = 3) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    """Smallest id reachable over links of close fingerprints, by trying all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups(spark):
    draw = random.Random(1)
    words = ["the", "of", "Über", "naïve", "x y", "cat", "DOG", "1"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(0, 9))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "One", "two words", "a\x0bb\x0cc\x1cd", texts[5], "long text " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: fingerprint(t) for i, t in enumerate(texts)}
    groups = components(want)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_near_duplicates(docs).collect()}
    assert got == {i: (f"{want[i]:016x}", groups[i]) for i in want}
    kept = {r["doc_id"] for r in drop_near_duplicates(docs).collect()}
    assert kept == set(groups.values())


def test_every_close_pair_is_found(spark):
    # Chains and clusters of fingerprints that differ in up to two bits, the top bit included.
    draw = random.Random(2)
    prints = set()
    for _ in range(60):
        at = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 6)):
            prints.add(at)
            at ^= 1 << draw.randrange(64) ^ (1 << draw.choice([63, draw.randrange(64)]))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = components({p: p & (1 << 64) - 1 for p in signed})
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    assert {r["fingerprint"]: r["component"] for r in near_duplicate_groups(table).collect()} == want


def test_odd_tables(spark):
    docs = spark.createDataFrame(
        [(None, "same words here", 1), (None, "same words here", 2), (7, None, 3), (7, None, 3)], "doc_id long, text string, fingerprint int"
    )
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, "same words here"), (7, "")]
    assert simhash_near_duplicates(docs).count() == 4
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert simhash_near_duplicates(docs.limit(0)).count() == 0
