import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from voltline.llm.bpe import VOCABULARY, coder, encode_texts
from voltline.llm.token_files import library_coder, read_tokens, token_file_index, write_tokens

SCHEMA = "doc_id long, text string, id string, tokens int"


def texts() -> list[str | None]:
    """Invented texts, with odd characters from all over Unicode."""
    rng = random.Random(3)
    chars = [chr(c) for c in range(1, 0x3100)] + ["😀", "中", "e\u0301"]
    out = [None, "", " \n", "aaaaaaa aaaaaaaaaaaa", "İSTANBUL ΣΑΣ ΟΔΟΣ.", "it's we'LL 'RE !'s 1234",
           "a<|endoftext|>b <|startoftext|><|endoftext|>", "banana" * 300, "%%% *** $$$ &&&"]
    for _ in range(120):
        out.append("".join(rng.choices(chars, k=60)))
        out.append(" ".join("".join(rng.choices("thenaidoré,.'", k=rng.randrange(14)))
                            for _ in range(40)))
    return out


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_encode_and_decode_equal_the_library(spark, library):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    for r in encode_texts(spark.createDataFrame(rows, SCHEMA)).collect():
        ids = library.encode(rows[r.id][1] or "", add_special_tokens=False).ids
        assert r.tokens == ids, rows[r.id]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_character_equals_the_library(library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    words = [f"a{chr(c)}b'S{chr(c)}1" for c in range(1, 0x110000)
             if not 0xD800 <= c < 0xE000 and not (0x20000 < c < 0xE0000 and c % 97)]
    want = [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    for encode in (coder(path)[0], library_coder(path)):
        ids, ends = encode(words)
        got = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        assert [w for w, a, b in zip(words, got, want, strict=True) if a != b] == []
        encode.forget()


@pytest.mark.parametrize("most", [0, 10])
def test_token_files_hold_every_document_in_order(spark, library, tmp_path, most):
    rows = [(i * 7 % 1000, t, "x", 1) for i, t in enumerate(texts())]
    path = str(tmp_path / "tokens")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", most)
    try:
        write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), path)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    got = {r.id: r for r in token_file_index(spark, path).collect()}
    start = 0
    for doc, text, *_ in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    column = pq.ParquetFile(files[0]).metadata.row_group(0).column(3)
    assert column.has_column_index and column.has_offset_index and column.has_dictionary_page
    assert read_tokens(spark, path).where("id = 7").select("n_tokens").count() == 1
    write_tokens(spark.createDataFrame([], SCHEMA), path + "-empty")
    assert token_file_index(spark, path + "-empty").count() == 0
