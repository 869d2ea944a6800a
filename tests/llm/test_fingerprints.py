import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pedalcast.llm import queries
from pedalcast.llm.components import connected_components
from pedalcast.llm.fingerprints import (
    choose_key_blocks,
    count_near_duplicates,
    hamming_similarity,
    find_near_pairs,
    simhash,
)
from pedalcast.llm.near_dedup import (
    drop_near_duplicates,
    group_near_copies,
    shard_positions,
    build_spanning_edges,
)
from pedalcast.llm.tiles import signed
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_df


def reference_simhash(
    text: str | None, shingle_size: int, weight_fn=lambda count: count
) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    term_counts = Counter(
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )
    hashes = np.array(
        [xxh64_intdigest(term.encode(), 42) for term in term_counts], np.uint64
    )
    weights = np.array(list(map(weight_fn, term_counts.values())))
    return sum(
        2**bit
        for bit in range(64)
        if 2 * weights[hashes >> bit & 1 == 1].sum() > weights.sum()
    )


def find_pairs_within_radius(fingerprints: list[int], radius: int) -> list[tuple]:
    pairs = (
        (low, high, ((low ^ high) % 2**64).bit_count())
        for low, high in combinations(sorted(set(fingerprints)), 2)
    )
    return [pair for pair in pairs if pair[2] <= radius]


def reference_connected_components(
    nodes: list[int], edges: list[tuple]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (low, high) for low, high, *_ in edges if roots[low] != roots[high]
    ]:
        for low, high in unmerged_edges:
            roots[low] = roots[high] = min(roots[low], roots[high])
    return roots


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprints with a dense cluster, a long chain, isolated pairs at Hamming distances 0-8 and duplicates."""
    rng = random.Random(0)

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(2**bit for bit in rng.sample(positions, num_bits))

    fingerprints = [
        flip_random_bits(2**63, rng.randrange(6), range(0, 64, 5)) for _ in range(300)
    ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    for num_bits in list(range(9)) * 20:
        fingerprints += [base := rng.getrandbits(64), flip_random_bits(base, num_bits)]
    return list(map(signed, fingerprints))


def test_simhash_matches_weighted_reference(odd_docs):
    docs_df = odd_docs.union(
        odd_docs.withColumn("text", F.concat(F.lit("A b " * 50), "text"))
    )
    for text, fingerprint in docs_df.select("text", simhash(F.col("text"))).collect():
        assert fingerprint == signed(reference_simhash(text, 2, int.bit_length))


def test_similarity_decreases_with_fraction_of_changed_words(spark):
    def make_edited_text(seed: int, num_kept: int) -> str:
        return (
            f"{random_text(num_kept, seed)} {random_text(400 - num_kept, 100 + seed)}"
        )

    rows = [
        (num_kept, random_text(400, seed), make_edited_text(seed, num_kept))
        for num_kept in (0, 200, 390, 400)
        for seed in range(1, 40)
    ]
    pairs_df = create_df(spark, rows, "kept int, text string, other string")
    means_df = pairs_df.groupBy("kept").agg(
        F.avg(hamming_similarity(simhash(F.col("text")), simhash(F.col("other"))))
    )
    assert [mean for _, mean in collect_sorted_rows(means_df)] == pytest.approx(
        [0.5, 0.667, 0.93, 1], abs=0.03
    )


@pytest.mark.parametrize(
    "radius, key_blocks, part_rows",
    [(3, 2, 16), (3, 4, 1024), (6, 1, 1024), (5, None, 64), (0, 1, 16)],
)
def test_find_near_pairs_returns_each_pair_within_radius_once(
    spark, radius, key_blocks, part_rows
):
    fingerprints = make_clustered_fingerprints()
    df = create_df(spark, zip([*fingerprints, None]), "fingerprint long")
    assert collect_sorted_rows(
        find_near_pairs(df, radius, key_blocks, part_rows)
    ) == find_pairs_within_radius(fingerprints, radius)


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_choose_key_blocks_bounds_bucket_size_as_input_grows(radius):
    for num_fingerprints in (0, 10**4, 10**8, 10**10, 10**12):
        key_blocks = choose_key_blocks(num_fingerprints, radius)
        assert num_fingerprints / 2 ** (64 * key_blocks / (radius + key_blocks)) < 500
        assert key_blocks == 2 or num_fingerprints > 10**4


def test_count_near_duplicates_includes_exact_duplicates(spark, shuffled_joins):
    fingerprints = make_clustered_fingerprints()
    counts_df = count_near_duplicates(
        with_conflicting_columns(
            create_df(spark, zip([*fingerprints, None]), "fingerprint long")
        ),
        part_rows=16,
    )
    expected = [
        (
            value,
            sum(((value ^ other) % 2**64).bit_count() <= 3 for other in fingerprints)
            - 1,
        )
        for value in sorted(fingerprints)
    ]
    assert collect_sorted_rows(counts_df, "fingerprint", "near_rows") == [
        *expected,
        (None, None),
    ]
    assert_conflicting_columns_preserved(counts_df)
    assert count_near_duplicates(create_df(spark, [], "fingerprint long")).isEmpty()


@pytest.mark.parametrize("minimum", range(1, 9))
def test_every_set_of_matching_positions_contains_a_shard(minimum):
    for matching_positions in combinations(range(8), minimum):
        assert any(
            set(shard) < set(matching_positions) for shard in shard_positions(minimum)
        )


@pytest.mark.parametrize("distance, part_rows", [(3, 16), (1, 1024), (7, 200)])
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, part_rows):
    fingerprints = list(set(make_clustered_fingerprints()))
    edges = build_spanning_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"), distance, part_rows
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, distance)
    )


def test_connected_components_on_chain_and_star_graphs(spark, shuffled_joins):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600) if leaf != 500),
        (900, 901),
        (901, 900),
    ]
    roots_df = connected_components(
        create_df(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    expected = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force_with_transitive_near_duplicates(
    spark, tables, tmp_path
):
    docs = tables.frame(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).values.tolist()
    docs += [(5000 + edits, random_text(900 - 3 * edits, 0)) for edits in range(60)]
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_simhash(text, 3) for doc_id, text in docs}
    roots = reference_connected_components(
        list(fingerprints.values()),
        find_pairs_within_radius(list(fingerprints.values()), 3),
    )
    component_ids = {}
    expected = [
        (doc_id, f"{value:016x}", component_ids.setdefault(roots[value], doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert (
        collect_sorted_rows(queries.simhash_near_dedup(spark, str(tmp_path)))
        == expected
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, _, component_id in expected
    )


def test_groups_edge_case_documents_and_keeps_one_row_per_group(odd_docs):
    fingerprints = [
        (doc_id, signed(reference_simhash(text, 3)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    component_ids = {
        value: doc_id for doc_id, value in reversed(fingerprints) if doc_id is not None
    }
    expected = [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]
    assert Counter(collect_sorted_rows(group_near_copies(odd_docs))) == Counter(
        expected
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id")
        == sorted(zip(component_ids.values()))
        and deduplicated_df.columns == odd_docs.columns
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_drop_near_duplicates_plans_single_scan_when_rows_are_unique(
    spark, tiny_tables, capsys
):
    drop_near_duplicates(queries.read_table(spark, tiny_tables.folder)).explain()
    assert (
        len(
            re.findall(r"FileScan parquet \[doc_id#\d+L,text#", capsys.readouterr().out)
        )
        == 1
    )


def test_handles_null_ids_and_empty_input(spark, no_docs, shuffled_joins):
    assert (
        collect_sorted_rows(
            group_near_copies(create_documents_df(spark, [(None, "a"), (None, "A")])),
            "component_id",
        )
        == [(None,)] * 2
    )
    assert drop_near_duplicates(no_docs).isEmpty()
