"""Token counts, token files, packed sequences and byte-level BPE against the public libraries."""

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from turnout.llm import byte_bpe, packing, queries, token_counts, token_files
from turnout.llm.tokens import load_encoder, tokenizer_file

from .made import documents, odd_texts, words


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]


def le(ids):
    return np.array(ids, "<u4").tobytes()


def test_counts_equal_the_library(spark, small_dir, landed, library):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.document_token_counts(spark, small_dir).collect()}
    want = {i: (len((t or "").encode()), n := len(library(t)), n > 2048) for i, t in landed}
    assert got == want


def test_counts_of_odd_texts(spark, library):
    rows = list(enumerate(odd_texts()))
    for size in (64, 1000, 65_536):  # small chunks force many splices and widened overlaps
        counts = token_counts.count_tokens(
            documents(spark, rows), tokenizer_file("word_bpe_49k.json"), chunk_chars=size, overlap_chars=8
        )
        assert {r["doc_id"]: r["n_tokens"] for r in counts.collect()} == {i: len(library(t)) for i, t in rows}
    assert token_counts.count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json")).collect() == []


def test_splices_in_texts_without_white_space(library):
    """Texts made up for the test: Japanese sentences, a dotted path and one endless word."""
    rng = np.random.default_rng(2)
    letters = np.array(list("日本語の文章はつながるカナ々ー"))
    sentences = ["".join(rng.choice(letters, n)) + end for n, end in zip(rng.integers(1, 40, 300), "。、！？」" * 60, strict=True)]
    tokenizer = load_encoder(tokenizer_file("word_bpe_49k.json")).tokenizer
    for text in ("".join(sentences), ".".join(["node's", "x'.s", "42", "_a", "b!?c"] * 200), "verylong" * 900):
        for size in (100, 1000):
            assert token_counts.spliced_count(tokenizer, text, size, 8) == len(library(text))


def test_encoder_equals_the_library(landed, library):
    encoder = load_encoder(tokenizer_file("word_bpe_49k.json"))
    for text in [t for _, t in landed] + odd_texts():
        assert encoder.encode((text or "").encode()) == le(library(text))


def test_columns_are_encoded_as_their_texts(landed, library):
    encoder = load_encoder(tokenizer_file("word_bpe_49k.json"))
    texts = [t for _, t in landed] + odd_texts() + ["", None, " It's. Well!? x'. ,a A.b <|endoftext|>. É, E\u0301. \x1cend.", "..."]
    for column in (pa.array(texts, pa.string()), pa.array(texts, pa.string())[3:9], pa.array([None, ""], pa.string()), pa.array([], pa.string())):
        ids, ends = encoder.encode_all(column)
        want = [library(t) for t in column.to_pylist()]
        assert ids.tolist() == [i for text in want for i in text]
        assert ends.tolist() == np.cumsum([len(text) for text in want]).tolist()


def test_new_words_are_encoded_once_for_a_column():
    encoder = load_encoder(tokenizer_file("word_bpe_49k.json"))
    asked, encode_new = [], encoder._words.encode_new
    encoder._words.encode_new = lambda word: asked.append(word) or encode_new(word)
    try:
        encoder.encode_all(pa.array(["Unheardof, unheardof", "unheardof! UNHEARDOF."]))
    finally:
        del encoder._words.encode_new
    assert asked == [b"unheardof"]


def test_bit_packing_round_trip():
    rng = np.random.default_rng(0)
    for bits in (1, 5, 8, 15, 16, 17, 31, 32):
        ids = rng.integers(0, 1 << bits, 1003, dtype=np.uint64).astype("<u4")
        packed = token_files.pack_ids(ids, bits)
        assert len(packed) <= (1003 + 7) // 8 * bits
        for start, count in ((0, 1003), (7, 1), (500, 503), (1003, 0)):
            assert (token_files.unpack_ids(packed, bits, start, count) == ids[start : start + count]).all()


def check_files(found, rows, library, end):
    start = 0
    assert [r["doc_id"] for r in found] == sorted(i for i, _ in rows)
    for r, (_, text) in zip(found, sorted(rows), strict=True):
        ids = [*library(text), end]
        assert (r["start"], r["ids"]) == (start, le(ids))
        start += len(ids)


def test_token_files_hold_every_text(spark, small_dir, landed, library, tmp_path):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.token_file_contents(spark, small_dir).collect()}
    start = 0
    for i, text in sorted(landed):
        ids = [*library(text), 2]
        assert got[i] == (start, len(ids), zlib.crc32(le(ids)))
        start += len(ids)
    rows = [(9 - i, t) for i, t in enumerate(odd_texts())]
    path = str(tmp_path / "blocks")
    token_files.write_token_blocks(documents(spark, rows), path, tokenizer_file("word_bpe_49k.json"), end_id=2, block_ids=100)
    check_files(token_files.read_token_blocks(spark, path).orderBy("doc_id").collect(), rows, library, 2)
    empty = str(tmp_path / "empty")
    token_files.write_token_blocks(documents(spark, []), empty, tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_blocks(spark, empty).collect() == []


def check_packed(rows, found, library, window=2048):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == {i for i, _ in rows}
    total = 0
    for i, text in rows:
        ids, at = [*library(text), 1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) and r["length"] > 0
            assert r["ids_crc32"] == zlib.crc32(le(ids[at : at + r["length"]]))
            at += r["length"]
        assert at == len(ids)
        total += at
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    return total / (window * len(sequences))


def test_packing_keeps_every_token(spark, small_dir, landed, library):
    used = check_packed(landed, queries.packed_sequences(spark, small_dir).collect(), library)
    assert used > 0.97
    odd = list(enumerate(odd_texts()))
    path = tokenizer_file("word_bpe_49k.json")
    check_packed(odd, packing.pack_documents(documents(spark, odd), path, end_id=1).collect(), library)
    same = [(i, "the same words") for i in range(500)]
    assert check_packed(same, packing.pack_documents(documents(spark, same), path, end_id=1, window=64).collect(), library, 64) > 0.9
    assert packing.pack_documents(documents(spark, []), path, end_id=1).collect() == []


def test_plans_use_up_any_histogram():
    rng = np.random.default_rng(1)
    for case in range(20):
        lengths = rng.integers(1, 256, 1 + case)
        histogram = {int(n): int(c) for n, c in zip(lengths, rng.integers(1, 5000, len(lengths)), strict=True)}
        used = defaultdict(int)
        for parts, n in packing.plan_sequences(histogram, 256):
            assert sum(parts) <= 256 and n > 0
            for a in parts:
                used[a] += n
        assert used == histogram


def test_byte_bpe_equals_the_library(spark, small_dir, landed):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda b: hashlib.sha256(b).hexdigest()
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.byte_bpe_round_trip(spark, small_dir).collect()}
    for i, text in landed:
        ids = known.encode_ordinary(text or "")
        assert got[i] == (len(ids), digest(le(ids)), digest((text or "").encode()))
    rows = list(enumerate([*odd_texts(), "a  b   c ", " \n x", "aaaaaaaaaaaaaaa" * 9, "\0 nul", " ".join(words(3, 50, 10**9))]))
    encoded = byte_bpe.encode_texts(documents(spark, rows), path)
    found = {r["doc_id"]: r for r in byte_bpe.decode_texts(encoded, path).collect()}
    for i, text in rows:
        assert found[i]["ids"] == le(known.encode_ordinary(text or "")), text
        assert found[i]["decoded"] == (text or "").encode()
    assert byte_bpe.encode_texts(documents(spark, []), path).collect() == []


def test_long_pieces_and_bounded_memory():
    """Unbroken pieces, made up for the test, merge one by one or side by side with the same result."""
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.load_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("aeinorstläß"), n)) for n in (2, 3, 17, 500, 20_000)] + ["a" * 3000, "x  y   z \n w", "''s  it's "]
    assert bpe.encode_batch(texts) == [le(plain.encode_ordinary(t)) for t in texts]
    raws = [t.encode() for t in texts[:4]]
    assert bpe._merge(raws, 1024) == [bpe._merge_one(r, 1024) for r in raws]
    small = byte_bpe.ByteBPE(bpe.ranks, limit=2000)
    for k in range(50):
        assert small.encode_batch([f"word{k}ly  twice"]) == [le(plain.encode_ordinary(f"word{k}ly  twice"))]
        assert len(small._words) < 30


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])
