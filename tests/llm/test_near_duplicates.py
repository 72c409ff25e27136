import random
from itertools import combinations

import numpy as np
import pytest

from churnkeel.llm.components import connected_components
from churnkeel.llm.hyperminhash import (
    BAND_REGISTERS,
    BANDS,
    NUM_REGISTERS,
    estimate_jaccard,
    sketch,
)
from churnkeel.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    group_near_duplicates,
)
from churnkeel.llm.queries import near_duplicate_groups
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    make_random_text,
    make_frame,
    with_colliding_columns,
    words,
)
from tests.support import read_pandas


def brute_force_components(
    texts: dict[int, str], width: int
) -> dict[int, tuple[int, int, bool]]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(text.encode().lower().decode())
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 180 * len(shingles[a] & shingles[b])
            >= 80 * (len(shingles[a]) + len(shingles[b]))
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    }


def collect_by_doc_id(grouped_df) -> dict:
    return {
        row.doc_id: (row.n_shingles, row.component_id, row.kept)
        for row in grouped_df.collect()
    }


@pytest.mark.parametrize("union", [10, 500, 20_000])
@pytest.mark.parametrize("similarity", [0.0, 0.8])
def test_jaccard_estimate_is_unbiased_and_band_collision_rate_matches_theory(
    union, similarity
):
    rng = np.random.default_rng(union)
    set_size = round(union * (1 + similarity) / 2)
    hash_samples = rng.integers(0, 2**64, (150, union), np.uint64)
    matches = np.array(
        [
            sketch(hashes[:set_size]) == sketch(hashes[-set_size:])
            for hashes in hash_samples
        ]
    )
    assert estimate_jaccard(
        matches.sum(axis=1), set_size, set_size
    ).mean() == pytest.approx(similarity, abs=0.004)
    assert matches.reshape(-1, BANDS, BAND_REGISTERS).all(
        axis=2
    ).mean() == pytest.approx(similarity**BAND_REGISTERS, abs=0.02)
    assert similarity or matches.sum(axis=1).mean() > 0.008 * NUM_REGISTERS


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1300, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    components = dict(
        connected_components(make_frame(spark, edges, a="bigint", b="bigint")).collect()
    )
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 1301), 1000
    )


@pytest.mark.parametrize("width, block_shingles", [(2, 10_000), (5, BLOCK_SHINGLES)])
def test_clusters_near_threshold_match_brute_force(spark, width, block_shingles):
    rng = random.Random(width)
    texts = [
        make_random_text(rng, num_words)
        for num_words in (1, 2, 3, 6, 11, 30, 60, 60, 120, 120, 400)
    ]
    for _ in range(600):
        base_text = rng.choice(texts[: rng.choice([11, None])])
        texts.append(
            apply_random_edits(
                rng, base_text, rng.randint(0, 1 + len(base_text) // (20 * width))
            )
        )
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    grouped_df = group_near_duplicates(
        documents(spark, texts_by_id.items()),
        shingle_words=width,
        block_shingles=block_shingles,
    )
    assert collect_by_doc_id(grouped_df) == brute_force_components(texts_by_id, width)


def test_inclusive_threshold_and_edge_cases(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    cases = [
        ((None, "a b c d e"), 4, 6, False),
        ((1, None), 0, 1, True),
        ((2, " \n"), 0, 2, True),
        ((3, "É"), 1, 3, True),
        ((4, "é"), 1, 4, True),
        ((4, "é"), 1, 4, True),
        ((5, "\té "), 1, 4, False),
        ((6, "A b\nc d e"), 4, 6, True),
        ((7, "a b c d e f"), 5, 6, False),
        ((8, "a b c d"), 3, 8, True),
        ((9, long_text), 199_999, 9, True),
        ((10, f"{long_text} more"), 200_000, 9, False),
    ]
    docs_df = with_colliding_columns(documents(spark, [row for row, *_ in cases]))
    grouped_rows = (
        group_near_duplicates(docs_df, shingle_words=2).orderBy("doc_id").collect()
    )
    assert [row[-3:] for row in grouped_rows] == [case[1:] for case in cases]
    deduped_rows = drop_near_duplicates(docs_df, shingle_words=2).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [1, 2, 3, 4, 6, 8, 9]
    assert_colliding_columns_preserved(grouped_rows + deduped_rows)
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, tiny):
    texts = read_pandas(tiny, "documents").set_index("doc_id").text.to_dict()
    assert collect_by_doc_id(
        near_duplicate_groups(spark, tiny)
    ) == brute_force_components(texts, 2)
