import random

from tables import as_tables, documents

import corpus_pipeline


def test_stages_keep_columns_and_their_decisions_last(spark, tmp_path):
    rnd = random.Random(8)
    words = {"en": [f"the{n}word" for n in range(400)], "de": [f"das{n}stück" for n in range(400)]}

    def text(lang, n):
        return " ".join(rnd.choice(words[lang]) for _ in range(n))

    rows = [(n, text("en" if n % 2 else "de", 120), "en" if n % 2 else "de", f"s{n % 4}") for n in range(80)]
    passage = text("en", 60)
    rows += [(100 + n, rows[1][1], "en", "s1") for n in range(5)]
    rows += [(200 + n, f"{text('en', 50)} {passage} {text('en', 50)}", "en", "s2") for n in range(4)]
    rows += [(300, None, None, None), (301, "12 345", None, "s1")]
    docs, kept = documents(spark, rows, "id"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        docs = after.checkpoint()
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert {300, 301} & set(kept[0]) == set() and len(kept[0]) == len(rows) - 2
    assert set(kept[1]) == set(kept[0]) - set(range(100, 105))
    assert set(kept[2]) == set(kept[1]) and not any(passage[50:-50] in t for t in kept[2].values())
    assert set(kept[3]) <= set(kept[2])


def test_whole_run(spark, tmp_path):
    rows = [(n, f"some plain words for document {n} " * 3, "en", "a") for n in range(20)]
    found = corpus_pipeline.run(spark, as_tables(documents(spark, rows), tmp_path / "t"))
    assert found.columns == ["doc_id", "ids"] and 0 < found.count() <= 20
    assert corpus_pipeline.run(spark, as_tables(documents(spark, []), tmp_path / "e")).count() == 0
