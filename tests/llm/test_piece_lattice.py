import os
import random

import pytest
from tables import as_tables, documents

from harmonia.llm import piece_lattice
from harmonia.llm.piece_lattice import Vocabulary, default_model, document_pieces, encode_words


@pytest.fixture(scope="module")
def library():
    """The library's own best-path search over the same pieces."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def test_words_equal_the_librarys_best_path(spark, library):
    rnd = random.Random(4)
    texts = ["Hello", "unbelievable", "naïveté", "straßenbahn", "Привет", "internationalization", "x" * 40]
    texts += ["".join(rnd.choice("aeiounstrlédch") for _ in range(rnd.randint(1, 14))) for _ in range(300)]
    frame = spark.createDataFrame([(f"▁{t}",) for t in {*texts}], "word string")
    got = {r["word"][1:]: list(r["ids"]) for r in encode_words(frame, Vocabulary.load(default_model())).collect()}
    assert got == {t: library.encode(t) for t in {*texts}}


def test_documents_decode_to_their_texts(spark, tmp_path, library):
    rows = [(1, "The  cat, 42 mice ▁ and\n\na  dog.\t", "en", "s"), (2, None, None, None), (3, "", "en", "s"), (4, "日本語 \U0001f600 ok", "ja", "s"),
            (5, "one two three", "en", "s"), (6, "one two three", "en", "s"), (7, "many words " * 20_000, "en", "s"), (8, " ", "en", "s")]
    got = {r["doc_id"]: r for r in document_pieces(spark, as_tables(documents(spark, rows, "part"), tmp_path / "t")).collect()}
    assert {i for i, r in got.items() if not r["decodes"]} == {1}  # its own ▁ reads as a blank
    assert got[2]["ids"] == got[3]["ids"] == []
    assert got[5]["ids"] == got[6]["ids"] == library.encode("one two three")
    assert got[7]["n_pieces"] == len(got[7]["ids"]) == len(library.encode("many words " * 20_000))


def best_path(vocabulary: Vocabulary, text: str) -> list[int]:
    """Ids of the highest total score, by trying every piece at every place."""
    scores, out = {p: (s, n) for p, n, s in vocabulary.pieces}, []
    for word in vocabulary.words(text):
        best = [(0.0, [])]
        for end in range(1, len(word) + 1):
            found = [(best[at][0] + scores[word[at:end]][0], best[at][1] + [scores[word[at:end]][1]])
                     for at in range(end) if word[at:end] in scores]
            best.append(max(found, key=lambda path: path[0]))
        out += best[-1][1]
    return out


def test_ids_that_repeat_or_are_null_keep_their_own_texts(spark, monkeypatch):
    monkeypatch.setattr(piece_lattice, "PART_DOCUMENTS", 3)
    texts = ["one text", "another text", "a third", None, "fifth", "", "one text", "the last one"]
    docs = documents(spark, [(None if n % 3 == 0 else 7, t, "en", "s") for n, t in enumerate(texts)])
    vocabulary = Vocabulary.load(default_model())
    got = sorted((r["id"] is None, list(r["ids"])) for r in piece_lattice.encode(docs, vocabulary).collect())
    assert got == sorted((n % 3 == 0, best_path(vocabulary, t or "")) for n, t in enumerate(texts))


def test_a_very_long_word_equals_the_best_path(spark):
    rnd = random.Random(8)
    vocabulary = Vocabulary.load(default_model())
    words = ["▁" + "".join(rnd.choice("aeinrstlé") for _ in range(n)) for n in (1023, 1024, 30_000)]
    got = {r["word"]: list(r["ids"]) for r in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), vocabulary).collect()}
    scores = {p: (s, n) for p, n, s in vocabulary.pieces}
    for word in words:
        best = [(0.0, 0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max(((best[at][0] + scores[word[at:end]][0], end - at, scores[word[at:end]][1])
                             for at in range(max(0, end - 20), end) if word[at:end] in scores), key=lambda x: x[:2]))
        ids, at = [], len(word)
        while at:
            ids.append(best[at][2])
            at -= best[at][1]
        assert got[word] == ids[::-1]


def test_empty_table(spark, tmp_path):
    assert document_pieces(spark, as_tables(documents(spark, []), tmp_path / "t")).count() == 0
