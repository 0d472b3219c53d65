"""Test that pigeonring search has full recall regardless of differing bit positions or bucket splits."""

import random
from itertools import combinations

import numpy as np
import pytest

from railtally.llm.simhash import Ring, connect_fingerprints, drop_near_duplicates
from tests.llm import plain
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize("distance", range(5))
def test_every_difference_within_hamming_distance_passes_probe_and_chain_filters(
    distance,
):
    ring = Ring(distance)
    differences = np.array(
        [*map(sum, combinations([2**n for n in range(64)], distance))], "uint64"
    )
    passes_any_probe = np.zeros(len(differences), bool)
    for start, mask in ring.probes():
        is_candidate = differences & mask == 0
        for length in range(1, ring.segments + 1):
            chain_distance = np.bitwise_count(differences & ring.chain(start, length))
            is_candidate &= chain_distance <= ring.budget(length)
        passes_any_probe |= is_candidate
    assert passes_any_probe.all()


def test_probe_key_has_at_least_twice_the_bits_of_a_segment():
    assert min(mask.bit_count() for _, mask in Ring(4).probes()) >= 2 * (64 // 5)


@pytest.mark.parametrize(("distance", "max_bucket"), [(4, 4096), (4, 16), (6, 64)])
def test_connected_components_match_brute_force(spark, distance, max_bucket):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, bit_width=63):
        return value ^ sum(2**bit for bit in rng.sample(range(bit_width), n_bits))

    centres = [rng.getrandbits(63) for _ in range(30)]
    fingerprints = {
        flip_bits(centre, rng.randint(0, distance + 2)) for centre in centres * 12
    }
    fingerprints |= {
        flip_bits(centres[0], rng.randint(0, 9), bit_width=26) for _ in range(400)
    }
    current_fingerprint = centres[1]
    for _ in range(40):
        fingerprints.add(
            current_fingerprint := flip_bits(current_fingerprint, distance)
        )

    fingerprints_df = frame(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    roots_df = connect_fingerprints(fingerprints_df, Ring(distance), max_bucket)
    components = plain.connected_components(fingerprints, distance)
    assert dict(collect_sorted_rows(roots_df)) == {
        fp: min(components[fp]) for fp in fingerprints if fp != min(components[fp])
    }


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    docs = make_edge_case_documents()
    components = plain.connected_components(
        [plain.fingerprint(text) for _, text, _ in docs], 4
    )
    deduped_rows = collect_sorted_rows(
        drop_near_duplicates(frame(spark, DOCUMENT_SCHEMA, docs))
    )
    assert set(deduped_rows) <= set(docs) and len(deduped_rows) == len(
        set(components.values())
    )
    assert {row[0] for row in deduped_rows} == {
        group for *_, group in plain.simhash_groups(docs)
    }
