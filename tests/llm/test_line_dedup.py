"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from epitally.llm import line_dedup
from epitally.llm.line_dedup import LineDeduplicator
from tests.llm.texts import (
    collect_by_id,
    make_documents,
    replace_random_words,
    find_python_plan_nodes,
    words,
)
from tests.support import get_final_plan


def brute_force_line_dedup(texts, threshold):
    """Return the line count, removed line numbers and deduplicated text for each input text."""
    seen_sets, results = [], []
    for text in texts:
        lines, removed = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            tokens = set(line.lower().encode().split())
            if tokens and any(
                Fraction(len(tokens & seen), len(tokens | seen)) >= threshold
                for seen in seen_sets
            ):
                removed.append(index)
            seen_sets.append(tokens)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((len(lines), removed, deduped_text))
    return results


@pytest.mark.parametrize(
    "dedup",
    [
        LineDeduplicator(0.8, counters=4096),
        LineDeduplicator(0.5, counters=64, crowded_words=256),
    ],
)
def test_line_dedup_matches_brute_force(spark, dedup):
    rng = random.Random(1)
    lines = [" ".join(words(rng, rng.randint(1, 9), vocabulary=14)) for _ in range(150)]
    for size in (9, 18, 63, 64, 130, 700):
        original = words(rng, size)
        for _ in range(10):
            variant = replace_random_words(rng, original, rng.randint(0, size // 5 + 1))
            lines.append(" ".join(variant[rng.randint(0, size // 6) :]))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += [
        None,
        "",
        "\n \n\n",
        "É b\tc\r\n\nc  B é\n",
        "p q r s t",
        "p q r s",
        "p q r",
    ]
    actual = collect_by_id(dedup.deduplicate(make_documents(spark, texts)))
    expected = brute_force_line_dedup(texts, Fraction(str(dedup.threshold)))
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == expected


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    rng = random.Random(2)
    original = words(rng, 30_000)
    long_line = " ".join(original)
    variant = " ".join(replace_random_words(rng, original, 1000))
    docs_df = make_documents(
        spark, ["a b", "a b", "c d", "a b", long_line, variant], [1, 1, 1, None, 2, 3]
    )
    deduped_df = LineDeduplicator(counters=64).deduplicate(docs_df)
    assert not find_python_plan_nodes(deduped_df)
    assert sorted((row.doc_id or 0, row.text) for row in deduped_df.collect()) == [
        *((0, ""), (1, "a b"), (1, "a b"), (1, "c d")),
        *((2, long_line), (3, "")),
    ]


def test_plans_have_no_python_nodes_and_reuse_prefix_shuffle(spark, monkeypatch):
    plans, checkpoint = [], line_dedup.checkpoint
    monkeypatch.setattr(
        line_dedup,
        "checkpoint",
        lambda df: plans.append(get_final_plan(df)) or checkpoint(df),
    )
    LineDeduplicator(counters=64).deduplicate(
        make_documents(spark, ["a b c d e", "a b c d", "f"])
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian", "".join(plans))
    (self_join_plan,) = (plan for plan in plans if "LeftSemi" in plan)
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(CASE WHEN \(token", self_join_plan
    )


def test_empty_table(spark):
    assert (
        LineDeduplicator(counters=64).deduplicate(make_documents(spark, [])).collect()
        == []
    )
