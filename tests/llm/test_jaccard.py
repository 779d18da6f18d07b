from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard import jaccard_join
from tests.llm.samples import query_corpus, documents, generate_text
from tests.support import assert_rows_equal


def brute_force_dedup(rows, width=5, threshold=Fraction(3, 4)) -> list[tuple]:
    shingles = defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] |= {
            b" ".join(words[start : start + width]) for start in starts
        }
    shingles.pop(None, None)
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            components.update(dict.fromkeys(merged, merged))
    component_ids = {doc_id: min(component) for doc_id, component in components.items()}
    return [
        (n, len(shingles[n]), component_ids[n], degrees[n], component_ids[n] == n)
        for n in shingles
    ]


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate clusters of repeatedly edited and truncated copies, many with a shared footer."""
    rng = Random(seed)
    texts = []
    footer = generate_text(-1, 40).split()
    for cluster_id in range(25):
        variants = [generate_text(cluster_id + 2, rng.choice([6, 20, 60, 150])).split()]
        for _ in range(120 if cluster_id == 0 else rng.randrange(10)):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5)}"
            variants.append(words[: max(len(words) - rng.randrange(3), 1)])
        texts += [" ".join(words + footer * (rng.random() < 0.4)) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


def test_query_matches_brute_force(spark, data):
    expected = brute_force_dedup(
        query_corpus(data, "SELECT doc_id, text FROM documents")
    )
    assert_rows_equal(queries.near_duplicates(spark, data), expected)


@pytest.mark.parametrize(
    ("seed", "width", "threshold", "block_rows"),
    [(1, 5, 0.75, 7), (2, 2, 0.5, 512), (3, 1, 1, 1)],
)
def test_clusters_match_brute_force_for_any_block_size(
    spark, seed, width, threshold, block_rows
):
    rows = generate_near_duplicates(seed)
    joined_df = jaccard_join(documents(spark, rows), width, threshold, block_rows)
    assert_rows_equal(joined_df, brute_force_dedup(rows, width, Fraction(threshold)))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "Hi there",
        "hi\tTHERE ",
        "Éa",
        "éa",
        "x " * 50,
        "x x x x x",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "a b c d e f g h i j"]
    texts += [long_text, long_text[20_000:] + " end"]
    rows = [
        *enumerate(texts),
        (4, "Hi there"),
        (None, "Hi there"),
        (20, "one"),
        (20, "two"),
    ]
    expected = brute_force_dedup(rows)
    assert {(10, 3, 10, 1, True), (12, 6, 12, 0, True), (20, 2, 20, 0, True)} < set(
        expected
    )
    assert_rows_equal(jaccard_join(documents(spark, rows)), expected)


def test_handles_skew_from_one_large_cluster(spark):
    base_text = generate_text(0, 200)
    rows = [
        (doc_id, f"{base_text} {doc_id}" if doc_id % 2 else base_text)
        for doc_id in range(3_000)
    ]
    joined_df = jaccard_join(documents(spark, rows), block_rows=200)
    assert_rows_equal(
        joined_df.groupBy("component_id", "n_links").count(), [(0, 2_999, 3_000)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(jaccard_join(documents(spark, rows)), brute_force_dedup(rows))
