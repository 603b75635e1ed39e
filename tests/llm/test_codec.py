"""The BPE codec against the tokenizers library, and token files against what was written."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm import bpe, jobs, token_files

TEXTS = [
    "It's a plain text, isn't it?  12,345 words…",
    "Żółć, ÅNGSTRÖM and étude; ΟΔΟΣ 東京タワー 🙂🙂 ​",
    "ends with <|endoftext|> and goes on<|startoftext|>",
    "tabs\tand\x00control\x07 marks\r\n\n",
    "aaaa" * 3000 + " zqxjkv" * 500,
    "İstanbul ǅ ß ﬁ ½ Ⅷ ٣٤",
    " \n ",
    "",
    None,
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_and_texts_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = {r["doc_id"]: r for r in bpe.round_trip(docs, path).collect()}
    packed = {r["doc_id"]: r for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["token_ids"] == ids
        assert np.frombuffer(packed[i]["token_ids"], "<u4").tolist() == ids
        assert rows[i]["decoded_text"] == packed[i]["decoded_text"] == library.decode(ids, skip_special_tokens=False)


def test_fragments_end_where_no_token_joins(path):
    codec = bpe.BpeCodec(path)
    for word in ("zqxjkvv", "hello", "x"):
        parts = codec.fragments(word)
        assert "".join(parts) == word
        assert all(a[-1] + b[0] not in codec.joined for a, b in zip(parts, parts[1:]))


def test_token_files_give_back_every_document(spark, tmp_path):
    texts = {i * 3: "x" * (i * 37 % 5000) for i in range(200)} | {7: None, 8: ""}
    docs = spark.createDataFrame([*texts.items(), (None, "lost id")], "doc_id long, text string")
    encode = lambda: lambda text: np.arange(len(text), dtype="<u4").tobytes()
    files = token_files.write_token_files(docs, str(tmp_path / "tokens"), encode, frame_bytes=4096)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    assert [r["doc_id"] for r in rows] == [None, *sorted(texts)]
    before = 0
    for r in rows:
        n = len(texts.get(r["doc_id"], "lost id") or "")
        assert (r["start"], r["n_tokens"], bytes(r["token_ids"])) == (before, n, np.arange(n, dtype="<u4").tobytes())
        before += n


def test_single_documents_are_read_and_damage_is_noticed(tmp_path):
    path = tmp_path / "one.tokens"
    with open(path, "wb") as out:
        writer = token_files.TokenFileWriter(out, frame_bytes=64)
        for i in range(50):
            writer.add(i, np.full(i, i, "<u4").tobytes())
        writer.finish()
    with open(path, "rb") as file:
        reader = token_files.TokenFileReader(file)
        assert [(d, len(ids)) for d, _, ids in reader.read([3, 40])] == [(3, 12), (40, 160)]
        assert len(reader.seek) > 10
    data = bytearray(path.read_bytes())
    data[int(reader.starts[5]) - 1] ^= 1  # one bit of the fifth frame is turned for the test
    path.write_bytes(data)
    with open(path, "rb") as file, pytest.raises(Exception):
        token_files.TokenFileReader(file).frame(4)


def test_an_empty_table_gives_no_file(spark, tmp_path):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), lambda: str.encode)
    assert token_files.read_token_files(files).collect() == []


def test_checksums_of_read_ids_need_no_second_python_step(spark, tmp_path, path):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.token_file_round_trip(spark, str(tmp_path), path)
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()  # its workers would hold all ids once more
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_long_words_have_the_ids_of_the_library(path):
    codec, library = bpe.BpeCodec(path), Tokenizer.from_file(path)
    library.no_truncation()
    for n in (bpe.SHORT_WORD - 1, bpe.SHORT_WORD, bpe.SHORT_WORD + 1):
        for word in (("zqxjkvthe" * n)[:n], "é" * (n // 2) + "x" * (n % 2)):
            ids = np.frombuffer(codec.encode(word), dtype="<u4").tolist()
            assert ids == library.encode(word, add_special_tokens=False).ids
