"""Tests that encoding, packing and token files produce the same IDs as the tokenizers library."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from gablework.llm import arrays, chunked_bpe, jobs, token_files
from gablework.llm.arrays import bytes_of
from gablework.llm.chunked_bpe import (
    find_chunk_boundaries,
    decode_documents,
    encode_by_chunks,
    encode_documents,
    encode_shared_chunks,
)
from gablework.llm.encoder import Encoder, resolve_tokenizer_path
from gablework.llm.grammar import Grammar
from gablework.llm.packing import first_fit, pack_documents, unpack_pieces
from gablework.llm.token_files import (
    read_token_documents,
    read_token_range,
    write_token_files,
)
from tests.llm.support import (
    create_documents_df,
    nulls_last,
    edge_case_rows,
    pack_ids,
    generate_text,
    unpack_ids,
)
from tests.support import collect_dicts, collect_tuples

BYTES = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
WORDS = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "path", [BYTES, WORDS], ids=["bytes", "words"]
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

# Synthetic fragments that exercise normalizers and pre-tokenizers.
FRAGMENTS = [*"  \t\n\r\x1c\x85  　,.!'aAéÉßÿİΣ7٣漢🙂̸́<=", "'s", "'re", "the"]
FRAGMENTS += [" Word", "<|endoftext|>", "<|startoftext|>"]


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def expected_token_ids(text: str | None, path: str) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@PARAMETRIZE_TOKENIZERS
def test_piecewise_and_chunked_encoding_match_full_text_encoding(
    spark, rng, monkeypatch, path
):
    monkeypatch.setattr(chunked_bpe, "MEAN_CHUNK_BYTES", 8)
    monkeypatch.setattr(chunked_bpe, "MIN_CHUNK_BYTES", 2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(3000)]
    encoder = Encoder(spark, path)
    expected = [expected_token_ids(text, path) for text in texts]
    assert split_by_offsets(*encoder.encode(pa.array(texts))) == expected
    assert split_by_offsets(*encode_by_chunks(pa.array(texts), encoder, {})) == expected


def test_consecutive_spaces_are_not_split_before_special_token_or_end_of_text(
    spark, tmp_path
):
    tokenizer = Tokenizer(BPE({"a": 0, "Ġ": 1, "ĠĠ": 2}, [("Ġ", "Ġ")]))
    path = f"{tmp_path}/t.json"
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<s>"])
    tokenizer.save(path)
    texts = ["aa  ", "aa  <s>a", "aa   a"]
    expected = [expected_token_ids(text, path) for text in texts]
    assert split_by_offsets(*Encoder(spark, path).encode(pa.array(texts))) == expected


def test_windows_expand_when_tokenizer_merges_across_words(spark, rng, tmp_path):
    merges = [("a", " "), ("a ", "b"), ("a b", " "), ("a b ", "c")]
    tokens = [*"abcd ", *map("".join, merges)]
    path = str(tmp_path / "phrases.json")
    Tokenizer(BPE({token: n for n, token in enumerate(tokens)}, merges)).save(path)
    texts = [
        " ".join(rng.choices(["a b c", "d", "dd", "a b"], k=900)) for _ in range(30)
    ]
    actual = encode_by_chunks(pa.array(texts), Encoder(spark, path), {})
    assert split_by_offsets(*actual) == [
        expected_token_ids(text, path) for text in texts
    ]


def test_duplicate_chunks_are_encoded_once_even_beyond_broadcast_limit(
    spark, rng, tmp_path, monkeypatch
):
    passage = generate_text(rng, 1500)
    log_path = tmp_path / "encoded"
    broadcast_digests = []
    rows = [
        (n, f"{generate_text(rng, 10 + n)} {passage} {generate_text(rng, 30)}")
        for n in range(8)
    ]

    class RecordingEncoder(Encoder):
        def encode(self, texts):
            with log_path.open("ab", buffering=0) as log_file:
                for text in texts.cast(pa.binary()).to_pylist():
                    log_file.write(f"{sha256(text).hexdigest()}\n".encode())
            return super().encode(texts)

    def spy_encode_shared_chunks(*args):
        frequent_chunks, per_text_chunks = encode_shared_chunks(*args)
        broadcast_digests.extend(frequent_chunks)
        return frequent_chunks, per_text_chunks

    monkeypatch.setattr(chunked_bpe, "Encoder", RecordingEncoder)
    monkeypatch.setattr(chunked_bpe, "encode_shared_chunks", spy_encode_shared_chunks)
    encoded_df = encode_documents(
        create_documents_df(spark, rows, partitions=8), WORDS, shared_bytes=2000
    )
    assert sorted(collect_tuples(encoded_df)) == [
        (n, pack_ids(expected_token_ids(text, WORDS))) for n, text in rows
    ]

    data, offsets = bytes_of(pa.array([text for _, text in rows]))
    chunk_counts = Counter(
        arrays.split_at_offsets(data, find_chunk_boundaries(data, offsets)).to_pylist()
    )
    duplicates = {
        sha256(chunk).digest(): chunk
        for chunk, count in chunk_counts.items()
        if count > 1
    }
    assert 0.8 < sum(map(len, duplicates.values())) / len(passage.encode()) <= 1
    assert 0 < sum(len(duplicates[digest]) for digest in broadcast_digests) <= 2000
    encode_counts = Counter(log_path.read_text().split())
    assert len(duplicates) > 20 and {
        encode_counts[digest.hex()] for digest in duplicates
    } == {1}


@PARAMETRIZE_TOKENIZERS
def test_edge_case_round_trip_matches_reference_tokenizer(spark, path):
    encoded_df = encode_documents(
        create_documents_df(spark, edge_case_rows()), path, decode=True
    )
    expected = [
        (doc_id, expected_token_ids(text, path)) for doc_id, text in edge_case_rows()
    ]
    expected = [
        (n, pack_ids(ids), library(path).decode(ids, False)) for n, ids in expected
    ]
    assert Counter(collect_tuples(encoded_df)) == Counter(expected)
    assert Counter(collect_tuples(decode_documents(encoded_df, path))) == Counter(
        row[::2] for row in expected
    )


def naive_first_fit(sizes: list[int], capacity: int) -> list[int]:
    remaining, bins = [capacity] * len(sizes), []
    for size in sizes:
        bins.append(
            next(i for i, available in enumerate(remaining) if available >= size)
        )
        remaining[bins[-1]] -= size
    return bins


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_matches_naive_first_fit(sizes):
    assert first_fit(sizes, 20) == naive_first_fit(sizes, 20)


def test_packing_group_uses_first_fit_decreasing(spark, rng):
    rows = [(n, generate_text(rng, rng.randrange(60))) for n in range(200)]
    token_counts = {n: len(expected_token_ids(text, BYTES)) + 1 for n, text in rows}
    pieces = [
        (n, start, min(100, token_counts[n] - start))
        for n in token_counts
        for start in range(0, token_counts[n], 100)
    ]
    pieces.sort(key=lambda piece: -piece[2])
    expected = defaultdict(list)
    for piece, sequence_id in zip(
        pieces, naive_first_fit([piece[2] for piece in pieces], 100)
    ):
        expected[sequence_id].append(piece)
    sequences_df = pack_documents(
        create_documents_df(spark, rows), BYTES, end_id=1, capacity=100
    )
    assert {
        row["sequence_id"]: [
            (p["doc_id"], p["start"], p["length"]) for p in row["pieces"]
        ]
        for row in collect_dicts(sequences_df)
    } == expected


def test_identical_rows_are_balanced_across_packing_groups(spark):
    docs = spark.range(100_000).selectExpr(
        "IF(id < 9, id, NULL) AS doc_id", "'a home' AS text"
    )
    pieces_df = unpack_pieces(
        pack_documents(docs, BYTES, end_id=1, group_bytes=600_000)
    )
    actual = collect_tuples(
        pieces_df.groupBy("ids", expr("shiftright(sequence_id, 32)")).count()
    )
    assert {ids for ids, *_ in actual} == {
        pack_ids([*expected_token_ids("a home", BYTES), 1])
    }
    sizes = [count for *_, count in actual]
    assert len(sizes) == 12 and sum(sizes) == 100_000 and max(sizes) < 1.1 * min(sizes)


def test_null_doc_ids_do_not_skew_token_file_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "tasks_for", lambda *_: 4)
    docs = spark.range(20_000).selectExpr(
        "bigint(NULL) doc_id", "IF(id < 99, 'a', 'b c') AS text"
    )
    write_token_files(docs, output_dir := str(tmp_path / "tokens"), WORDS, end_id=2)
    parts = collect_tuples(spark.read.parquet(f"{output_dir}/parts"))
    assert len(parts) == 4 and all(stop - start < 25_000 for _, start, stop in parts)
    actual = Counter(
        ids for (ids,) in collect_tuples(read_token_documents(spark, output_dir), "ids")
    )
    assert actual == {
        pack_ids([*expected_token_ids(t, WORDS), 2]): n
        for t, n in (("a", 99), ("b c", 19_901))
    }


def test_packed_sequences_contain_each_token_once_with_little_padding(spark, rng):
    rows = edge_case_rows() + [
        (n, generate_text(rng, rng.randrange(90))) for n in range(10, 600)
    ]
    options = {"end_id": 1, "capacity": 200, "pad_id": 9, "group_bytes": 200_000}
    sequences = collect_dicts(
        pack_documents(create_documents_df(spark, rows), BYTES, **options)
    )
    actual = Counter()
    for sequence in sequences:
        ids, position = unpack_ids(sequence["ids"]), 0
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, sequence["pieces"]
        ):
            assert offset == position
            position += length
            actual[doc_id, start, doc_tokens, pack_ids(ids[offset:position])] += 1
        assert position == sequence["n_tokens"] <= 200
        assert ids[position:] == (
            [] if position.bit_count() == 1 else [9] * (200 - position)
        )
    encoded = [(doc_id, [*expected_token_ids(text, BYTES), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), pack_ids(ids[start : start + 200]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 200)
    )
    assert sum(row["n_tokens"] for row in sequences) > 0.98 * 200 * len(sequences)
    sequences_by_id = {row["sequence_id"]: row for row in sequences}
    repacked = collect_dicts(
        pack_documents(create_documents_df(spark, rows[::-1], 5), BYTES, **options)
    )
    assert (
        len(sequences_by_id) == len(sequences)
        and {row["sequence_id"]: row for row in repacked} == sequences_by_id
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=9), max_size=9),
    st.booleans(),
    st.randoms(),
)
def test_grammar_expands_any_range_to_original_ids(phrases, large_vocab, rng):
    ids = np.array(
        [0, *(n for phrase in phrases * 12 if rng.random() < 0.9 for n in phrase)]
    )
    grammar = Grammar.of(ids, 100_000 if large_vocab else 4)
    start, stop = sorted(rng.sample(range(len(ids) + 1), 2))
    assert list(grammar.expand(0, len(ids))) == list(ids)
    assert list(grammar.expand(start, stop)) == list(ids[start:stop])


@pytest.mark.parametrize("phrase", [[7], list(range(50))])
def test_grammar_compresses_repeats_with_nested_rules(phrase):
    grammar = Grammar.of(np.array(phrase * 1000), 50)
    assert (
        len(grammar.symbols) + 2 * len(grammar.rules) < 150
        and grammar.lengths.max() > 100
    )


def test_token_files_store_edge_case_documents_in_order(
    spark, rng, tmp_path, monkeypatch, many_slices
):
    monkeypatch.setattr(arrays, "BLOCK_BYTES", 3000)
    rows = edge_case_rows() + [
        (n, generate_text(rng, rng.randrange(90))) for n in range(300, 10, -1)
    ]
    output_dir = str(tmp_path / "tokens")
    stream = []
    expected = []
    rows.sort(key=lambda row: sha256((row[1] or "").encode()).digest())
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        ids = [*expected_token_ids(text, WORDS), 2]
        expected.append((len(stream), doc_id, pack_ids(ids)))
        stream += ids
    write_token_files(create_documents_df(spark, rows), output_dir, WORDS, end_id=2)
    assert (
        sorted(
            collect_tuples(
                read_token_documents(spark, output_dir), "start", "doc_id", "ids"
            )
        )
        == expected
    )
    for start, stop in [
        (0, 1),
        (len(stream) - 20_000, len(stream) + 9),
        (len(stream), 10**9),
    ]:
        parts = sorted(collect_tuples(read_token_range(spark, output_dir, start, stop)))
        assert unpack_ids(b"".join(ids for _, ids in parts)) == stream[start:stop]


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    output_dir = str(tmp_path / "tokens")
    write_token_files(empty_df, output_dir, WORDS, end_id=2)
    assert collect_tuples(read_token_documents(spark, output_dir)) == []
    assert collect_tuples(encode_documents(empty_df, WORDS)) == []
    assert collect_tuples(pack_documents(empty_df, BYTES, end_id=1)) == []


def test_null_and_empty_texts_produce_only_end_tokens(spark, tmp_path):
    blank_df = create_documents_df(spark, [(None, None), (None, "")])
    output_dir = str(tmp_path / "tokens")
    write_token_files(blank_df, output_dir, WORDS, end_id=2)
    assert (
        collect_tuples(read_token_documents(spark, output_dir), "ids")
        == [(pack_ids([2]),)] * 2
    )
    assert (
        collect_tuples(encode_documents(blank_df, WORDS, decode=True))
        == [(None, b"", "")] * 2
    )
    assert collect_tuples(pack_documents(blank_df, BYTES, end_id=1), "ids") == [
        (pack_ids([1, 1]),)
    ]


def test_token_job_checksums_match_reference_tokenizer(spark, corpus_dir, corpus):
    expected_round_trip = []
    expected_stream = []
    start = 0
    for doc_id, text in corpus:
        ids = expected_token_ids(text, WORDS)
        hash_inputs = (pack_ids(ids), library(WORDS).decode(ids, False).encode())
        expected_round_trip.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in hash_inputs))
        )
        expected_stream.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))
        )
        start += len(ids) + 1
    assert (
        sorted(collect_tuples(jobs.token_round_trip(spark, corpus_dir)))
        == expected_round_trip
    )
    assert (
        sorted(collect_tuples(jobs.token_stream(spark, corpus_dir))) == expected_stream
    )

    encoded = {n: [*expected_token_ids(text, BYTES), 1] for n, text in corpus}
    tokens_seen = defaultdict(int)
    pieces = sorted(collect_tuples(jobs.packed_pieces(spark, corpus_dir)))
    for doc_id, start, length, crc, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (tokens_seen[doc_id], len(encoded[doc_id]))
        tokens_seen[doc_id] += length
        assert crc == zlib.crc32(pack_ids(encoded[doc_id][start : start + length]))
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in encoded.items()}


def test_block_encoding_has_bounded_peak_memory(spark):
    encoder = Encoder(spark, resolve_tokenizer_path("byte_bpe_50k.json"))
    texts = pa.array(["a dry room on the top floor " * 100] * 1000)
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts, 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (ids.reshape(1000, -1) == ids[: offsets[1]]).all()
    assert peak_bytes < 64 * 2**20
