"""Test passage deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import jobs
from epitally.llm.bucket_pointers import compute_bucket_pointers
from epitally.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import collect_by_id, make_documents, read_texts, words


def brute_force_passage_dedup(texts, length):
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), mask.__getitem__)
            if is_dup
        ]
        remaining = bytes(byte for byte, is_dup in zip(data, mask) if not is_dup)
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def outcomes(deduped_df):
    rows = sorted(deduped_df.collect(), key=lambda row: row.doc_id)
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=300),
    st.integers(1, 4),
    st.integers(1, 120),
)
def test_bucket_pointers_sort_suffixes_by_prefix(values, copies, depth):
    data = bytes(values * copies)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = {window: rank for rank, window in enumerate(sorted(set(windows)))}
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    assert np.unique_inverse(pointers).inverse_indices.tolist() == [
        ranks[w] for w in windows
    ]


@pytest.mark.parametrize(
    "length, part_runs", [(100, 20_000), (100, 3), (7, 10), (1, 20_000)]
)
def test_passage_dedup_matches_brute_force(spark, length, part_runs):
    rng = random.Random(length)

    def make_text(num_words):
        return " ".join(words(rng, num_words))

    passage = make_text(40)
    phrase = make_text(8)
    long_text = make_text(12_000)
    texts = [
        *(f"{make_text(20)} {passage} {make_text(5)}" for _ in range(40)),
        *(f"{make_text(15)} {phrase} {make_text(15)}" for _ in range(40)),
        *(passage[:size] + "!" for size in (98, 99, 100, 101)),
        *("".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)),
        *(None, "", "a" * 5000, "xyz" * 34, "qrs" * 35, "é€😀" * 60),
        *(long_text, long_text[500:70_000] + make_text(30) + long_text[:150]),
    ]
    ids = rng.sample(range(-200, 200), len(texts))
    deduped_df = remove_repeated_passages(
        make_documents(spark, texts, ids), length, part_runs
    )
    sorted_texts = [text for _, text in sorted(zip(ids, texts))]
    assert outcomes(deduped_df) == brute_force_passage_dedup(sorted_texts, length)


def test_matches_do_not_cross_document_boundaries(spark):
    texts = ["abcde", "fghij", "abcdefghij"]
    deduped_df = remove_repeated_passages(make_documents(spark, texts).coalesce(1), 8)
    assert outcomes(deduped_df) == [([], text.encode()) for text in texts]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "the same twenty bytes"
    docs_df = make_documents(
        spark, [text, text, "another text under that id", text], [5, 5, 5, None]
    )
    rows = remove_repeated_passages(docs_df, 10).collect()
    assert sorted((row.doc_id or 0, len(row.kept)) for row in rows) == [
        (0, 0),
        (5, 21),
        (5, 21),
        (5, 26),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_job_reports_digests_of_remaining_bytes(spark, small_dir):
    texts = read_texts(small_dir)
    actual = collect_by_id(jobs.repeated_passages(spark, small_dir))
    for (doc_id, text), (spans, remaining) in zip(
        texts.items(), brute_force_passage_dedup(texts.values(), 100)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            digest,
        )
