"""Test that sequence packing preserves all tokens and that exchanges reduce the bin count."""

import os
import sys
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from anaquel.functions.relational import create_literal_df
from anaquel.llm.bin_search import best_fit_decreasing, improve_by_exchanges
from anaquel.llm.jobs import TOKENIZER_FILE
from anaquel.llm.packing import assemble_sequences, pack_sequences, place_pieces
from anaquel.llm.tokens import TOKEN_TYPE, encoder_factory, tokenize
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    rng = Random(1)
    encode = encoder_factory(tokenizer_json)()
    reference = Tokenizer.from_str(tokenizer_json)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "the",
        "12",
        "<|endoftext|>",
    ]
    characters = [
        chr(code) for code in range(0, sys.maxunicode // 5, 97) if code >> 11 != 0x1B
    ]
    texts = ["".join(rng.choices([*fragments, char, char], k=9)) for char in characters]
    for text in [*texts, "", "ab" * 20_000, " " * 1_100_000 + "a"]:
        assert (
            encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        ), text


def test_exchanges_use_fewer_bins_than_best_fit():
    sizes = [5, 4, 3, 3, 3, 2]
    greedy_bins = best_fit_decreasing(sizes, 10)
    assert (
        len(greedy_bins) == 3 and len(improve_by_exchanges(greedy_bins, sizes, 10)) == 2
    )


def test_exchanges_pack_triplets_near_optimally():
    rng = Random(2)
    pairs = [(rng.randint(280, 370), rng.randint(280, 370)) for _ in range(100)]
    sizes = [size for a, b in pairs for size in (a, b, 1_000 - a - b)]
    greedy_bins = best_fit_decreasing(sizes, 1_000)
    assert (
        len(improve_by_exchanges(greedy_bins, sizes, 1_000))
        <= 104
        < 108
        < len(greedy_bins)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_search_preserves_items_and_reaches_local_optimum(sizes):
    def total_size(items) -> int:
        return sum(sizes[item] for item in items)

    def get_subset_sizes(items) -> set[int]:
        return {
            total_size(subset)
            for count in range(3)
            for subset in combinations(items, count)
        }

    bins = improve_by_exchanges(best_fit_decreasing(sizes, 30), sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < total_size(items) <= 30 for items in bins)
    for target, source in permutations(bins, 2):
        for delta in {
            added - removed
            for added in get_subset_sizes(source)
            for removed in get_subset_sizes(target)
        }:
            assert not (
                delta > 0 and total_size(source) < total_size(target) + delta <= 30
            )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n % 70)) for n in range(150)] + edge_case_rows(1_000)
    rows += [(200, " a" * 127), (201, " a" * 128)]
    pieces = tokenize(
        with_conflicting_columns(make_documents(spark, rows)), tokenizer_file(), 128, 0
    )
    packed = pack_sequences(pieces, 128, pool_size=500)
    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_TYPE).tolist()
        for row in assembled
    }

    recovered = defaultdict(list)
    for piece in sorted(packed.collect(), key=lambda row: row.piece):
        ids = recovered[piece.doc_id, piece.key]
        assert piece.start == len(ids) and (piece.piece == 0 or piece.length == 128)
        ids += sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
    reference = Tokenizer.from_file(tokenizer_file())
    expected = {(n, (*reference.encode(text or "").ids, 0)) for n, text, *_ in rows}
    assert {(doc_id, tuple(ids)) for (doc_id, _), ids in recovered.items()} == expected
    num_tokens = sum(len(ids) for _, ids in expected)
    assert (
        sum(map(len, sequences.values())) == num_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert len(sequences) < num_tokens / 128 + 8


@pytest.mark.parametrize(
    ("lengths", "fewest"), [([10, 20, 30, 40] * 30, 30), ([60] * 40, 40)]
)
def test_underfilled_sequences_are_merged_across_pools(spark, lengths, fewest):
    rows = [(n, n, 0, length, f"own {n}") for n, length in enumerate(lengths)]
    schema = "doc_id long, key long, piece int, length long, room string"
    pieces = create_literal_df(spark, rows, schema)
    packed = pack_sequences(pieces, 100, pool_size=12)
    packed_rows = packed.collect()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 100 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert (
        sorted(row[:5] for row in packed_rows) == rows
        and len(sequence_lengths) == fewest
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10"):
        place_pieces([5, length], 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_sequences(
            tokenize(make_documents(spark, []), tokenizer_file(), 128, 0), 128
        ).collect()
        == []
    )
