"""Test source mixing against word budgets computed in plain Python."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size, split

from epitally.llm.mixing import SourceMixer
from tests.llm.texts import collect_by_id, make_documents, find_python_plan_nodes, words


def compute_expected_targets(sizes, weights, max_epochs=3):
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if weights[s] * scale > max_epochs * sizes[s]
        }
        targets |= capped or {source: weights[source] * scale for source in uncapped}
    return targets


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    counts = {
        "big": 150,
        "Zed": 2,
        "a": 30,
        "": 9,
        "é": 20,
        "😀": 4,
        "\uffee": 12,
        None: 25,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["  \t".join(words(rng, rng.randint(1, 40))) for _ in sources]
    return [*texts, None, "", " \n"], [*sources, "a", "mute", "mute"]


def test_each_source_gets_exactly_its_budget(spark, corpus):
    texts, sources = corpus
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len((text or "").split())
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    assert any(0 < targets[source] == 3 * sizes[source] for source in sizes)

    docs_df = make_documents(spark, texts, sources=sources)
    plan_df = SourceMixer((5, 2, 1)).plan(docs_df)
    assert not find_python_plan_nodes(plan_df)
    actual = collect_by_id(plan_df)
    assert [actual[i].size for i in range(len(texts))] == [
        len((t or "").split()) for t in texts
    ]
    for source, target in targets.items():
        rows = [row for row in actual.values() if row.source == source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in rows
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5)
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1
    assert collect_by_id(SourceMixer((5, 2, 1)).plan(docs_df.repartition(5))) == actual


def test_mixed_output_contains_planned_words(spark):
    rng = random.Random(1)
    long_text = " " + "\n".join(words(rng, 100_000))
    texts = [long_text, "a b c", "a b c", "d e", "never taken"]
    docs_df = make_documents(
        spark, texts, [1, 2, 2, None, 3], ["web", None, None, None, "other"]
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    mixed_df = SourceMixer({"web": 1, None: 1}, share=0.5).apply(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    rows = mixed_df.collect()
    truncated_text = " " + "\n".join(long_text.split()[: 100_010 // 2 - 3 * 8])
    assert Counter(row.text for row in rows) == {
        truncated_text: 1,
        "a b c": 6,
        "d e": 3,
    }
    assert all(row.n_chars == len(row.text) and row.size == "extra" for row in rows)


def test_budget_is_spread_evenly_across_heavily_duplicated_rows(spark):
    docs_df = spark.range(200_001).selectExpr(
        "id", "7L AS doc_id", "'a b c' AS text", "'s' AS source"
    )
    mixed_df = SourceMixer((1,), share=1.5).apply(docs_df)
    word_counts_df = mixed_df.groupBy("id").agg(
        F.sum(size(split("text", " "))).alias("words")
    )
    assert dict(word_counts_df.groupBy("words").count().collect()) == {
        6: 100_000,
        5: 1,
        3: 100_000,
    }


def test_empty_table(spark):
    assert SourceMixer((5, 2, 1)).apply(make_documents(spark, [])).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        SourceMixer((1, -1))
