import hashlib

from pyspark.sql import functions as F
from tables import documents

from harmonia.llm.merkle_manifest import Manifest, folded, leaf_digest, verified


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc, text) -> str:
    values = (doc[0], doc[3], doc[2], None if doc[1] is None else len(doc[1]), text)
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of digests, and for each the joined siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, place in zip(paths, at):
            run, digit = runs[place // 16], place % 16
            path.append(("".join(run[:digit]), "".join(run[digit + 1:])))
        at, nodes = [place // 16 for place in at], [h("".join(run)) for run in runs]
    return nodes[0], paths


def received(row) -> str | None:
    """Some texts arrive altered; invented for the test."""
    return row[1] + "!" if row[1] is not None and (row[0] or 0) % 5 == 2 else row[1]


def with_received(spark, rows):
    docs = documents(spark, rows, "place")
    return docs.withColumn("copy", F.when(F.coalesce("doc_id", F.lit(0)) % 5 == 2, F.concat("text", F.lit("!"))).otherwise(F.col("text")))


def expected(rows: list[tuple]) -> set:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1]))) for s in sources]
    trees = [climb([leaf_of(r, r[1]) for r in group]) for group in members]
    root, tops = climb([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), top in zip(members, trees, tops):
        for row, path in zip(group, paths):
            steps = path + top
            node = leaf_of(row, received(row))
            for before, after in steps:
                node = h(before + node + after)
            out.append((row[0], leaf_of(row, row[1]), subroot, root, h("".join(b + a for b, a in steps)), node, node == root))
    return sorted(out, key=str)


def test_every_digest_equals_the_plain_procedure(spark):
    rows = [(n * 7 % 1009, f"Text {n} É" * (n % 4), "en", "hot") for n in range(300)]
    rows += [(2000 + n, None if n % 3 else "A b", None, f"s{n % 20}") for n in range(60)]
    rows += [(5000, "ALONE", "de", "one"), (5001, "", "de", None), (None, "No id", None, None), (None, None, None, "é")]
    rows += [(6000, "Twice", "en", "hot")] * 20
    got = verified(with_received(spark, rows), "copy")
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_small_and_empty_tables(spark):
    assert verified(documents(spark, []), "text").count() == 0
    rows = [(3, "Only", "en", "a")]
    assert [tuple(r) for r in verified(documents(spark, rows), "text").collect()] == expected(rows)


def test_proofs_of_a_few_requests(spark):
    docs = documents(spark, [(n, f"t{n}", "en", "ab"[n % 2]) for n in range(700)])
    manifest = Manifest.of(docs.select("source", "doc_id", leaf_digest().alias("leaf")))
    proofs = manifest.proofs(manifest.leaves.filter(F.col("doc_id").isin(5, 698)))
    assert [(r[0], r[1]) for r in proofs.select("doc_id", folded(F.col("leaf"), F.col("path"))).sort("doc_id").collect()] == [
        (5, manifest.root), (698, manifest.root)]
