from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tablecast.llm.components import connected_components
from tablecast.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tablecast.sources.literals import literal_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sorted_rows


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def groups_of(edges):
    groups = {}
    for a, b in edges:
        if b not in groups.get(a, ()):
            merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
            groups |= dict.fromkeys(merged, merged)
    return groups


@pytest.mark.parametrize(
    "ring", [Pigeonring(), Pigeonring(3, 4, 2), Pigeonring(2, 8, 8)]
)
def test_pigeonring_keeps_all_near_pairs_and_prunes_most_others(ring):
    bit_flips = [
        bits
        for count in range(ring.max_distance + 1)
        for bits in combinations(range(64), count)
    ]
    near_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    far_diffs = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    matched = np.zeros(len(near_diffs), bool)
    for start, mask in zip(*ring.lanes()):
        candidates = np.flatnonzero(near_diffs & mask == 0)
        matched[
            candidates[
                ring.survivors(
                    near_diffs[candidates],
                    np.full(len(candidates), start),
                    ring.chain_masks(),
                )
            ]
        ] = True
        assert (
            len(
                ring.survivors(
                    far_diffs & ~mask,
                    np.full(len(far_diffs), start),
                    ring.chain_masks(),
                )
            )
            < 250
        )
    assert matched.all()


def test_tiling_large_near_duplicate_cluster_preserves_components(spark, as_if_large):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(40)]]
    near_duplicates = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres * 3 + centres[:1] * 400
    ]
    fingerprints = sorted(set(map(signed, near_duplicates)))
    df = literal_table(spark, zip(fingerprints), "fingerprint long")
    edges = sorted_rows(link_fingerprints(df, block_size=16))
    assert groups_of(edges) == groups_of(find_near_duplicate_pairs(fingerprints))


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 300)]
        + [(900, 901)] * 2
    )
    random.Random(0).shuffle(edges)
    edges_df = literal_table(spark, [*edges, (950, 950), (None, 1)], "a long, b long")
    assignments = sorted_rows(
        connected_components(edges_df.coalesce(1), edges_at_once=60)
    )
    assert len(assignments) == len(groups_of(edges))
    assert len({component_id for _, component_id in assignments}) == 3
    assert groups_of(assignments) == groups_of(edges)


def test_deduplication_matches_brute_force_on_edge_cases(spark):
    long_text = generate_text(40, 3000)
    near_duplicates = [
        (50 + n, f"{long_text} {generate_text(n, n)}".upper(), "aa", None)
        for n in range(12)
    ]
    rows = [*edge_case_rows(), (40, long_text, "aa", None), *near_duplicates]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    groups = groups_of(find_near_duplicate_pairs(value for _, value in fingerprints))

    def get_canonical_id(value):
        member_ids = [
            n
            for n, other in fingerprints
            if other in groups.get(value, [value]) and n is not None
        ]
        return min(member_ids, default=None)

    docs_df = with_conflicting_columns(
        literal_table(spark, rows, DOCUMENT_SCHEMA), "fingerprint", "key", "_leads"
    )
    assert groups
    assert_rows_equal(
        group_near_duplicates(docs_df),
        [(n, value, get_canonical_id(value)) for n, value in fingerprints],
    )
    canonical_ids = {get_canonical_id(value) for _, value in fingerprints} - {None}
    expected = {
        (*row, "mine", "mine", "mine") for row in rows if row[0] in canonical_ids
    }
    assert_rows_equal(drop_near_duplicates(docs_df), expected)


def test_drop_near_duplicates_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
