"""Test token chunks against the tokenizer, and packing against its invariants and lower bound."""

import random
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epitally.llm import jobs, recipe, tokens
from epitally.llm.bin_evolution import Island
from epitally.llm.packing import GeneticPacker, assemble_sequences
from epitally.llm.tokens import Vocabulary, tokenize_documents
from epitally.session import create_small_dataframe
from tests.llm.texts import make_documents, read_texts

# Best-fit decreasing needs 11 bins of capacity 100 for these lengths; the optimum is 9.
BEST_FIT_ADVERSARIAL_LENGTHS = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def validate_and_count_sequences(rows, capacity):
    """Assert that chunks are contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(0, 100), min_size=1, max_size=60), st.integers())
def test_evolved_packings_contain_each_item_exactly_once(lengths, seed):
    island = Island(lengths, 100, random.Random(seed))
    for packing in island.evolve([], size=3, generations=15):
        assert sorted(item for _, items in packing for item in items) == list(
            range(len(lengths))
        )
        assert all(
            0 <= slack == 100 - sum(lengths[i] for i in items)
            for slack, items in packing
        )
        assert (
            len(island.packing(island.places(packing)[0]))
            == len(packing)
            >= island.fewest_bins
        )


def test_genetic_packer_outperforms_best_fit_decreasing(spark):
    assert (
        len(
            Island(BEST_FIT_ADVERSARIAL_LENGTHS, 100, random.Random(0)).evolve(
                [], 1, 0
            )[0]
        )
        == 11
    )
    chunks_df = create_small_dataframe(
        spark, zip(BEST_FIT_ADVERSARIAL_LENGTHS), "length BIGINT"
    )
    assert (
        validate_and_count_sequences(
            GeneticPacker(100, generations=200).pack(chunks_df).collect(), 100
        )
        < 11
    )


@pytest.mark.parametrize(
    "vocabulary", [recipe.VOCABULARY, Vocabulary("byte_bpe_50k.json", 50256)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [None, "", " \n", "It's ΣΑΣ 12,5\x1c \u0301e x \x0b y", "a<|endoftext|> b"]
    texts += ["a " * 63, "a " * 64, "twice", "twice", "no id", "İstanbul, " * 3000]
    doc_ids = [*range(8), 7, None, 10]
    chunks_df = tokenize_documents(
        make_documents(spark, texts, doc_ids), vocabulary, 64
    )
    packed_df = GeneticPacker(64, shard_pieces=50).pack(chunks_df).cache()
    rows = packed_df.collect()
    validate_and_count_sequences(rows, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    packed_df.unpersist()

    tokenizer = Tokenizer.from_str(vocabulary.read())
    expected = []
    for doc_id, text in zip(doc_ids, texts):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        expected += [
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        ]
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_ENCODED_BYTES", 2000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    rng = random.Random(0)
    fragments = [
        *"ab  \n\t'İΣ1.😀é\u0301\u0323\u00a0\u2000\u0344\u1112\u1161\0\x1c",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    tokenizer = Tokenizer.from_str(recipe.VOCABULARY.read())
    for row in tokenize_documents(
        make_documents(spark, texts), recipe.VOCABULARY, 4096
    ).collect():
        expected = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 1]


def test_job_packs_within_one_sequence_of_lower_bound(spark, medium_dir):
    rows = jobs.packed_sequences(spark, medium_dir).collect()
    assert (
        validate_and_count_sequences(rows, 4096)
        <= -(-sum(row.length for row in rows) // 4096) + 1
    )
    tokenizer = Tokenizer.from_str(recipe.VOCABULARY.read())
    expected = []
    for doc_id, text in read_texts(medium_dir).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, i, zlib.crc32(ids[i : i + 4096])) for i in range(0, len(ids), 4096)
        ]
    assert sorted((row.doc_id, row.start, row.ids_crc32) for row in rows) == expected


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    chunks_df = create_small_dataframe(
        spark,
        [(3, "x", "y", "z")],
        "length INT, offset STRING, item STRING, row STRING",
    )
    assert GeneticPacker(epochs=1).pack(chunks_df).collect() == [(3, "y", "z", 0, 0)]


@pytest.mark.parametrize("length", [None, -1, 4097])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        GeneticPacker().pack(
            create_small_dataframe(spark, [(length,), (5,)], "length INT")
        )


def test_empty_table(spark):
    assert recipe.build_sequence_layout(make_documents(spark, [])).collect() == []


def test_reads_vocabulary_from_custom_directory(tmp_path):
    (tmp_path / recipe.VOCABULARY.file_name).write_text("{}")
    assert replace(recipe.VOCABULARY, folder=str(tmp_path)).read() == "{}"
