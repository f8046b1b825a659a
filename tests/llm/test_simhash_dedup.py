import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tables import as_tables, documents

from harmonia.llm.simhash_dedup import document_groups, fingerprints, keep_one_of_each_group, near_links


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= most:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in prints}


def test_fingerprints_and_groups_match_all_pairs(spark, tmp_path):
    rnd = random.Random(5)
    words = [f"w{n}Ä" for n in range(300)]
    rows = []
    for n in range(60):
        text = [rnd.choice(words) for _ in range(rnd.choice([2, 9, 60, 200]))]
        rows.append((5 * n, " ".join(text), "en", "s"))
        rows.append((5 * n + 1, "\t".join(text).upper().replace("Ä", "ä" if n % 2 else "Ä"), "en", "s"))
        rows.append((5 * n + 2, " ".join(text[:-1] + ["new"]), "en", "s"))
    rows += [(1000, None, None, None), (1001, " \n", "en", "s"), (999, "", "en", "s")]
    got = {r["doc_id"]: r for r in document_groups(spark, as_tables(documents(spark, rows, "id"), tmp_path / "t")).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _, _ in rows}
    expected = components(prints, 4)
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == expected
    kept = keep_one_of_each_group(documents(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("most", [1, 3, 4])
def test_links_connect_what_all_pairs_connect(spark, most):
    rnd = random.Random(most)
    prints = [rnd.getrandbits(64) for _ in range(40)]
    for p in list(prints) * 4:
        prints.append(p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 7))))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = {tuple(r) for r in near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), most=most).collect()}
    mask = (1 << 64) - 1
    assert all(0 < ((a & mask) ^ (b & mask)).bit_count() <= most for a, b in links)
    joined = {i: i for i in set(signed)}
    for _ in joined:
        changed = False
        for a, b in links:
            low = min(joined[a], joined[b])
            changed |= joined[a] != low or joined[b] != low
            joined[a] = joined[b] = low
        if not changed:
            break
    groups = components(dict(zip(range(len(prints)), prints)), most)
    for i in groups:
        for j in groups:
            assert (groups[i] == groups[j]) == (joined[signed[i]] == joined[signed[j]])


def test_links_find_every_difference_within_the_leading_bits(spark, monkeypatch):
    from harmonia.llm import simhash_dedup

    rnd = random.Random(8)
    masks = [sum(1 << b for b in bits) for bits in combinations(range(56, 64), 4)]
    prints = [p for mask in masks for own in [rnd.getrandbits(64)] for p in (own, own ^ mask)]
    near = {frozenset(p) for p in combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 4}
    monkeypatch.setattr(simhash_dedup, "BUCKET_VARIANTS", len(prints) * 2081 // 200)  # deals by eight leading bits
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert {frozenset(x % 2 ** 64 for x in link) for link in links} == near and len(near) == len(masks)


def test_long_texts_add_up_in_parts(monkeypatch):
    from harmonia.llm import simhash_dedup

    text = " ".join(str(n) for n in range(900))
    whole = fingerprints([text])
    monkeypatch.setattr(simhash_dedup, "SLICE_BYTES", 800)
    assert fingerprints([text])[0] == whole[0] == plain_fingerprint(text)


def test_empty_table(spark):
    assert keep_one_of_each_group(documents(spark, [])).count() == 0


def test_one_row_of_each_group_is_kept_for_repeated_and_null_ids(spark):
    a, b, c = (" ".join(f"{k}{n}" for n in range(50)) for k in "abc")
    rows = [(7, a, "en", "s"), (7, a, "en", "s"), (7, b, "en", "s"), (3, b, "en", "s"), (None, b, "en", "s"),
            (None, c, "en", "s"), (None, c, "en", "s")]
    kept = keep_one_of_each_group(documents(spark, rows, "row"))
    assert kept.columns == documents(spark, rows, "row").columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(a, 7), (b, 3), (c, None)]
