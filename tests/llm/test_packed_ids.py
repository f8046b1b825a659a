import json
import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tables import as_tables, documents

from harmonia.llm import packed_ids
from harmonia.llm.packed_ids import block_bytes, document_tokens, pack, read_blocks, unpack

ids = st.lists(st.one_of(st.just(0), st.integers(0, 3), st.integers(0, 40_000), st.integers(32_760, 32_770),
                         st.integers(0, 2 ** 32 - 1)), max_size=400)


@given(ids)
def test_packed_words_round_trip(values):
    words, escapes = pack(np.array(values, np.uint64))
    assert unpack(words, escapes, len(values)).tolist() == values
    assert len(words) <= len(values) / 4 + 60


def test_blocks_reject_other_files():
    block = block_bytes([5], [3], np.array([1, 2, 3], np.uint64), 7)
    with pytest.raises(ValueError):
        list(read_blocks(block + b"12345678"))


def test_documents_read_back_equal_the_library(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(9, "Hello,\tWORLD don't  stop ΣΑΣ\n\n ok", "en", "s"), (3, None, None, None), (4, "", "en", "s"),
            (7, "naïve café ́x \x1c\x1d y z q <|endoftext|> 42", "fr", "s"),
            (1 << 40, "word " * 30_000, "en", "s"), (5, "x" * 3000, "en", "s"), (6, "It's ITS its, It's. don't!! a|b c| <|ENDOFTEXT|> <|endoftext|>. É, ÉÉ| word\". x'", "en", "s"), (-2, "日本語 テキスト straße œuvre, λόγος ŉ ǆ ﬁ день ʰ ª", "ja", "s")]
    tables = as_tables(documents(spark, rows, "ids").repartition(3), tmp_path / "t")
    got = document_tokens(spark, tables, path, end_id=1, output_dir=str(tmp_path / "out"))
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text, _, _ in sorted(rows):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    assert sorted(map(tuple, got.collect())) == expected


def library_rows(path, rows):
    from tokenizers import Tokenizer

    tokenizer, start, out = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    return out


def test_parts_of_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packed_ids, "FILE_BLOCKS", 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(n, f"{n} green boats " * 40_000) for n in range(12)]
    tables = as_tables(documents(spark, [(n, t, "en", "s") for n, t in rows]), tmp_path / "t")
    monkeypatch.setattr(packed_ids, "BLOCK_BYTES", 1000)
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        got = document_tokens(spark, tables, path, output_dir=str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(list((tmp_path / "out").glob("part-*"))) >= 6
    assert sorted(map(tuple, got)) == library_rows(path, rows)


def test_tokenizer_with_other_settings_gets_whole_texts(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        settings = json.load(file)
    settings["normalizer"] = None
    path = tmp_path / "cased.json"
    path.write_text(json.dumps(settings), encoding="utf-8")
    rows = [(1, "Hello World again"), (2, None), (3, "ÉTÉ Été été\n\nX")]
    tables = as_tables(documents(spark, [(n, t, "en", "s") for n, t in rows]), tmp_path / "t")
    assert sorted(map(tuple, document_tokens(spark, tables, str(path)).collect())) == library_rows(str(path), rows)


def test_empty_table(spark, tmp_path):
    assert document_tokens(spark, as_tables(documents(spark, []), tmp_path / "t")).count() == 0
