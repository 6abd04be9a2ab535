"""Test the chosen-path join and connected components against brute-force references."""

import random
from itertools import combinations, pairwise

import pytest

from epitally.llm.components import find_connected_components
from epitally.llm.near_dedup import ChosenPathJoin
from epitally.session import create_small_dataframe
from tests.llm.texts import collect_by_id, make_documents, replace_random_words, words


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def smallest_of_group(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(*[components[src] | components[dst]] * 2)
    return {node: min(component) for node, component in components.items()}


def assert_finds_all_links(spark, texts, join):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= round(100 * join.threshold) * len(a | b)
    ]
    assert collect_by_id(join.components(make_documents(spark, texts))) == {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in smallest_of_group(range(len(texts)), edges).items()
    }


def test_connected_components_of_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(100, 200)),
        (500, 500),
        (-1, 600),
    ] * 2
    actual_df = find_connected_components(
        create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    expected = smallest_of_group({node for edge in edges for node in edge}, edges)
    assert dict(actual_df.collect()) == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_matches_brute_force_near_threshold_and_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [None, "", " \t", "", "Two words", "two\nWORDS", "words two", "É a", "é a"]
    for size in [rng.randint(30, 300) for _ in range(40)] + [40_000]:
        tokens = words(rng, size)
        for _ in range(3):
            texts.append(" ".join(tokens))
            tokens = replace_random_words(rng, tokens, rng.randint(0, size // 50 + 1))
    # Boundary cases: 17 of 20 shingles shared (exactly the threshold), then 16 of 20.
    for prefix_length in (21, 20):
        tokens = words(rng, 24)
        texts += [" ".join(tokens), " ".join(tokens[:prefix_length])]
    rng.shuffle(texts)
    assert_finds_all_links(spark, texts, ChosenPathJoin(0.85))


def test_large_nodes_are_split_or_tiled_without_losing_matches(spark):
    rng = random.Random(2)
    template = words(rng, 120)
    passage = words(rng, 60)
    variants = [
        replace_random_words(rng, template, rng.randint(1, 3)) for _ in range(120)
    ]
    prefixed = [passage + words(rng, 40) for _ in range(80)]
    mutated = [
        replace_random_words(rng, base, 1)
        for base in rng.sample(variants + prefixed, 60)
    ]
    texts = [" ".join(tokens) for tokens in variants + prefixed + mutated]
    assert_finds_all_links(spark, texts, ChosenPathJoin(0.85, block_shingles=1200))


def test_drop_duplicates_preserves_schema(spark):
    docs_df = make_documents(
        spark, ["a b", "a b", "A B", "a b", "", ""], [1, 1, 2, None, 3, 4]
    )
    deduped_df = ChosenPathJoin().drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 1, 3, 4]


def test_empty_table(spark):
    assert ChosenPathJoin().components(make_documents(spark, [])).collect() == []


def test_higher_recall_and_lower_thresholds_require_more_trees():
    assert ChosenPathJoin(1).trees == 1
    assert ChosenPathJoin(0.85).trees < ChosenPathJoin(0.8).trees
    assert ChosenPathJoin(recall=0.9).trees < ChosenPathJoin(recall=0.999).trees
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathJoin(0)
