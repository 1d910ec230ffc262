"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from shopwright.llm import jobs
from shopwright.llm.simhash import Ring, drop_near_duplicates, group_by_simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_connected_components,
    generate_text,
)
from tests.support import (
    as_if_large,
    to_multiset,
    executed_plan,
    collect_rows,
    settings,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_every_near_duplicate_pair_shares_a_key_with_chains_within_budget(max_distance):
    ring = Ring(max_distance)
    key_filters = [
        (mask, list(zip(ring.chains(start), ring.budgets)))
        for start, mask in ring.keys()
    ]
    for bits in combinations(range(64), max_distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all((diff_mask & chain).bit_count() <= budget for chain, budget in chains)
            for mask, chains in key_filters
            if not diff_mask & mask
        )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 4096), (3, 25), (5, 4096), (0, 1)]
)
def test_clustered_fingerprint_groups_match_brute_force(
    spark, monkeypatch, max_distance, bucket_rows
):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 5 + 1)) for n in range(500)
    ]
    fingerprints = {
        n: centres[0 if n % 2 else n % 19] ^ mask for n, mask in enumerate(flip_masks)
    }
    rows = [(n, str(bits - (bits >> 63 << 64))) for n, bits in fingerprints.items()]
    monkeypatch.setattr(
        "shopwright.llm.simhash.fingerprint", lambda *_: expr("bigint(text)")
    )
    with as_if_large(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}
    ):
        groups_df = group_by_simhash(
            make_documents_df(spark, rows), 3, max_distance, bucket_rows
        )
        actual = dict(collect_rows(groups_df, "doc_id", "component_id"))
    assert actual == reference_duplicate_groups(fingerprints, max_distance)


def test_edge_cases_match_reference_fingerprints_and_keep_one_row_per_group(spark):
    actual = group_by_simhash(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    expected = [(doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64) for row in actual
    ) == to_multiset(expected)
    assert {(row.doc_id, row.component_id) for row in actual if not row.kept} == {
        (2, 1),
        (3, 1),
    }
    assert group_by_simhash(make_documents_df(spark)).isEmpty()


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (5, text),
        (5, text + " ko"),
        (8, text.upper()),
        (None, text),
        (9, "other"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "nameless")])
    with as_if_large(spark):
        deduped_df = drop_near_duplicates(docs_df)
        shuffles = re.findall(
            r"Exchange hashpartitioning\(id#", executed_plan(deduped_df)
        )
    assert len(shuffles) == 2, "one of the documents, and one of the kept keys"
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [(5,), (9,), (None,)]
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(deduped_df)


def test_documents_with_unique_ids_are_not_shuffled(spark):
    originals = [
        (n, generate_text(seed))
        for seed, n in enumerate([-(2**63), -65, -1, 0, 63, 64])
    ]
    duplicates = [
        (n, text) for n, (_, text) in zip([-64, -2, 1, 62, 65, 2**63 - 1], originals)
    ]
    docs_df = make_documents_df(spark, [*originals, *duplicates])
    deduped_df = drop_near_duplicates(docs_df)
    assert "Exchange hashpartitioning" not in executed_plan(deduped_df)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(originals)
    with as_if_large(spark):
        assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(deduped_df)
    assert drop_near_duplicates(make_documents_df(spark)).isEmpty()


def test_job_matches_brute_force(spark, sample, corpus):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in corpus.text.items()
    }
    groups = reference_duplicate_groups(fingerprints)
    expected = [
        (n, f"{bits:016x}", groups[n], groups[n] == n)
        for n, bits in fingerprints.items()
    ]
    assert to_multiset(jobs.group_similar_texts(spark, sample)) == to_multiset(expected)
