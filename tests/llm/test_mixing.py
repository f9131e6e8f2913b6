from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    stored_rows,
    split_words,
)
from thermotrail.llm import queries
from thermotrail.llm.cube import (
    LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
    undecided_indices,
)
from thermotrail.llm.mixing import apply_mix, named_weights, plan_mix
from thermotrail.session import overridden


def reference_mix_targets(source_sizes):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            over_cap := [
                source
                for source, weight in uncapped_weights.items()
                if scale * weight > 2 * source_sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]


def totals(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


@pytest.mark.parametrize("largest", [1, 3, 5000])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(largest):
    rng = np.random.default_rng(largest)
    inclusion_probs = rng.random(120)
    balancing_vars = np.column_stack([rng.integers(largest, size=120), np.ones(120)])
    flight_results = np.array(
        [run_flight_phase(inclusion_probs, balancing_vars, rng) for _ in range(600)]
    )
    assert all(
        len(undecided_indices(result)) <= LANDING_UNITS for result in flight_results
    )
    assert np.allclose(
        flight_results @ balancing_vars, inclusion_probs @ balancing_vars
    )
    assert np.abs(flight_results.mean(axis=0) - inclusion_probs).max() < 0.08
    selection = run_landing_phase(flight_results[0], balancing_vars)
    assert set(selection) == {0, 1}
    assert (
        np.abs((selection - inclusion_probs) @ balancing_vars)
        <= [max(1, largest / 50), 1.5]
    ).all()


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    source_sizes = totals((source, len(split_words(text))) for _, text, source in rows)
    mix_rows = queries.source_mix(spark, sample_dir).collect()
    targets = reference_mix_targets(source_sizes)
    assert sorted_rows(row[:3] for row in mix_rows) == sorted_rows(
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, source in rows
    )
    assert {row.source: row.target for row in mix_rows} == pytest.approx(targets)
    assert totals((row.source, row.taken) for row in mix_rows) == pytest.approx(
        targets, rel=0.01
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix_rows)


def test_large_source_is_balanced_across_blocks_deterministically(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, "w " * int(rng.lognormal(3, 1)), "hot" if n % 4 else None)
        for n in range(1200)
    ]
    docs = documents(spark, [*rows, (-1, "w", "unused")])
    weights = named_weights({"hot": 1, None: 1})
    plan_rows, repartitioned_rows = (
        plan_mix(df, weights, 0.7, block_documents=100).collect()
        for df in (docs, docs.repartition(7))
    )
    assert sorted_rows(plan_rows) == sorted_rows(repartitioned_rows)
    for source in ("hot", None, "unused"):
        source_rows = [row for row in plan_rows if row.source == source]
        assert source_rows[0].target == pytest.approx(
            0 if source == "unused" else 0.35 * sum(row.size for row in plan_rows)
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=10
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            len(source_rows) * source_rows[0].target / source_rows[0].source_size, abs=2
        )


def test_mix_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        (n, text, ["Z", "a", "é", None][n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, None, "wordless"),
        (None, "no id", "a"),
        (21, "w " * 300_000, "😀"),
        *[(22, "twice over", "Z")] * 2,
    ]
    docs = documents(spark, rows)
    plan_df = queries.plan_standard_mix(docs)
    plan_rows = plan_df.collect()
    mixed_df = apply_mix(docs, plan_df)
    assert sorted_rows(row[:3] for row in plan_rows) == sorted_rows(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    targets = reference_mix_targets(totals((row.source, row.size) for row in plan_rows))
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == totals(
        (row.doc_id, row.copies) for row in plan_rows
    )


def test_targets_match_reference_with_many_sources_and_tasks(spark):
    rng = np.random.default_rng(2)
    rows = [
        (n, "w " * int(rng.lognormal(3, 2)), f"{'aZé😀'[n % 4]}{n}" if n else None)
        for n in range(300)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_rows = queries.plan_standard_mix(documents(spark, rows)).collect()
    targets = reference_mix_targets(
        {source: len(split_words(text)) for _, text, source in rows}
    )
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)


def test_excess_budget_fills_only_weighted_sources_to_their_caps(spark):
    docs = documents(spark, [(1, "a b c", "x"), (2, "d", "y"), (3, "e f", "unused")])
    plan_df = plan_mix(docs, named_weights({"x": 1, "y": 9}), total_share=10)
    assert sorted_rows(plan_df.select("source", "target", "copies").collect()) == [
        ("unused", 0, 0),
        ("x", 6, 2),
        ("y", 2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.plan_standard_mix(documents(spark, [])).collect() == []
