import time
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import jobs
from tallyloom.llm.bin_completion import best_fit, lower_bound, pack_sizes
from tallyloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tallyloom.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.builders import collect_by_key, get_executed_plan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

TOKENIZER = resolve_tokenizer_path(jobs.TOKENIZER_FILE)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    "a",
    "the",
    "0",
    "1",
    "2",
    "'s",
    ".",
    "é",
    "<|endoftext|>",
]
TWO_BYTE_TEXTS = st.text(st.characters(max_codepoint=0x7FF))
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | TWO_BYTE_TEXTS
EDGE_CASE_TEXT_STRATEGY = st.sampled_from([*EDGE_CASE_TEXTS[1:], "ab" * 500])


def min_bin_count(sizes: list[int], free_space: tuple[int, ...], capacity: int) -> int:
    if not sizes:
        return len(free_space)
    size, *rest = sizes
    feasible_bins = (i for i, space in enumerate(free_space) if space >= size)
    next_states = {
        (*free_space[:i], free_space[i] - size, *free_space[i + 1 :])
        for i in feasible_bins
    }
    return min(
        min_bin_count(rest, state, capacity)
        for state in {*next_states, (*free_space, capacity - size)}
    )


def assert_gapless(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(4, 14) | st.integers(1, 30), min_size=1, max_size=9))
def test_search_finds_optimal_packing(sizes):
    bins = pack_sizes(np.array(sizes), 30, steps_per_item=10_000)
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert max(map(sum, bins)) <= 30
    assert lower_bound(np.array(sizes), 30) <= len(bins) == min_bin_count(sizes, (), 30)


def test_search_improves_on_best_fit_and_uses_it_as_fallback():
    sizes = np.repeat([51, 27, 26, 23], [60, 60, 60, 120])
    assert (
        len(pack_sizes(sizes, 100, steps_per_item=0))
        == len(best_fit(sizes, 100))
        == 110
    )
    assert len(pack_sizes(sizes, 100, steps_per_item=20)) == 90


def test_search_terminates_quickly_when_lower_bound_is_unreachable():
    sizes = np.random.default_rng(0).integers(513, 1024, 8192)
    start_time = time.process_time()
    assert len(pack_sizes(sizes, 2048, steps_per_item=20)) <= len(best_fit(sizes, 2048))
    assert time.process_time() - start_time < 20


def test_bin_can_hold_thousands_of_empty_documents():
    bins = pack_sizes(np.repeat([3000, 1], [30, 3000]), 8192, steps_per_item=20)
    assert (len(bins), sum(map(len, bins))) == (15, 3030)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_token_ids_match_reference_at_character_class_boundaries():
    tokenizer_json = Path(TOKENIZER).read_text(encoding="utf-8")
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u3000s7'.я。",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [
        "".join(parts) + suffix
        for parts in product(fragments, repeat=3)
        for suffix in ("", "a", " ")
    ]
    token_ids, offsets = TextEncoder(tokenizer_json)(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


@pytest.mark.parametrize(
    "phrase", ["12345\n", '{"key":17},', "да нет ", "確認しました。\n"]
)
def test_long_texts_without_latin_words_are_encoded_in_small_chunks(
    phrase, monkeypatch
):
    encoder = TextEncoder(Path(TOKENIZER).read_text(encoding="utf-8"))
    text = phrase * 2000
    original_by_word = encoder._by_word
    word_batches = []
    monkeypatch.setattr(
        encoder,
        "_by_word",
        lambda words: word_batches.append(words) or original_by_word(words),
    )
    token_ids, _ = encoder(pa.array([text]))
    assert token_ids.tolist() == Tokenizer.from_file(TOKENIZER).encode(text).ids
    assert max(map(len, word_batches[0].to_pylist())) < 20


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, corpus):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = set()
    texts = collect_by_key(
        spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id", "text"
    )
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        stops = range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.add(
                (doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop]))
            )
    packed_rows = jobs.packed_documents(spark, corpus).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    min_sequences = lower_bound(np.array([row.length for row in packed_rows]), 2048)
    assert assert_gapless(packed_rows, 2048) <= 1.005 * min_sequences


def test_edge_case_and_duplicate_rows_round_trip_through_packing(documents):
    texts = [*EDGE_CASE_TEXTS, generate_text(3000), *["the same row"] * 300]
    doc_ids = [None, *range(len(EDGE_CASE_TEXTS)), *[99] * 300]
    docs_df = add_conflicting_columns(
        documents(texts, doc_id=doc_ids), "piece start length ids"
    )
    pieces_df = add_conflicting_columns(
        tokenize_and_split(docs_df, TOKENIZER, capacity=64), "sequence_id offset"
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=100)
    rows = packed_df.collect()
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    assert assert_gapless(rows, 64) == len(sequences)
    assert get_executed_plan(packed_df).count("Exchange") == 1

    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        tokens = np.frombuffer(sequences[row.sequence_id], "<u4")
        tokens_by_doc[row.doc_id] += tokens[
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        * doc_ids.count(doc_id)
        for doc_id, text in zip(doc_ids, texts)
    }


def test_empty_input_produces_no_sequences(documents):
    assert pack_pieces(tokenize_and_split(documents([]), TOKENIZER)).isEmpty()
