import math
import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from chequered.llm import queries
from chequered.llm.mixing import (
    MixtureConfig,
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
)
from chequered.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    read_sample_rows,
    with_passthrough_columns,
)
from tests.plans import get_physical_plan

DOCS_SCHEMA = {"doc_id": "long", "source": "string", "text": "string"}
WEIGHTS_SCHEMA = {"source": "string", "weight": "double"}


def summarize_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def taken(rows):
    return sum(row.size * row.copies for row in rows)


def count_planned_copies(plan):
    return Counter(row.doc_id for row in plan.collect() for _ in range(row.copies))


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", None], [12, 3, 2, 3], k=1500)
    rows = [
        (n, source, "w " * round(rng.lognormvariate(4, 1.3)))
        for n, source in enumerate(sources)
    ]
    return create_small_df(spark, rows, DOCS_SCHEMA)


def test_redistributes_shortfall_from_capped_sources(spark):
    sizes = {"B": 790, "a": 10, "é": 160, None: 40}
    rows = [
        (n, source, "w\tw\n" * 5)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs = create_small_df(spark, rows, DOCS_SCHEMA)
    assert dict(assign_cyclic_weights(docs).collect()) == {
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }
    rows_by_source = summarize_by_source(plan_mix(docs, assign_cyclic_weights(docs)))
    targets = {"B": 370, "a": 30, "é": 480, None: 120}
    for source, source_rows in rows_by_source.items():
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], targets[source])
        }
        assert taken(source_rows) == targets[source]


@pytest.mark.parametrize("length_power", [1.0, 0.0])
def test_exponentially_tilted_rates_meet_targets_and_round_to_floor_or_ceil(
    spark, skewed, length_power
):
    weights = create_small_df(
        spark, [("hot", 1.0), ("b", 2.0), ("c", 1.5), (None, 2.0)], WEIGHTS_SCHEMA
    )
    for rows in summarize_by_source(
        plan_mix(skewed, weights, MixtureConfig(length_power=length_power))
    ).values():
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )
        tilts = [
            math.log(row.rate) / row.size**length_power
            for row in rows
            if 1e-99 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert taken(rows) == pytest.approx(rows[0].target, rel=1e-3)


def test_plan_is_deterministic_across_partitionings(skewed, with_conf):
    first = plan_mix(skewed, assign_cyclic_weights(skewed)).collect()
    with with_conf(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        second = plan_mix(
            skewed.repartition(11), assign_cyclic_weights(skewed)
        ).collect()
    assert sorted(first) == sorted(second)


def test_passthrough_column_does_not_affect_sampling(skewed):
    weights = assign_cyclic_weights(skewed)
    docs_with_note = with_passthrough_columns(skewed, "note")
    assert count_planned_copies(
        plan_mix(docs_with_note, weights)
    ) == count_planned_copies(plan_mix(skewed, weights))


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    rows = [(1, "a", "x y")] * 4 + [(None, "a", None), (2, "a", " "), (3, "blank", "")]
    rows += [(4, "unweighted", "w " * 300_000), (5, None, "é é")]
    passthrough_columns = ("size", "copies", "row_digest", "weight", "a.b")
    docs = with_passthrough_columns(
        create_small_df(spark, rows, DOCS_SCHEMA), *passthrough_columns
    )
    weights = [
        ("a", 1.0),
        ("blank", 1.0),
        (None, 1.0),
        ("absent", 9.0),
        ("unweighted", None),
    ]
    plan = plan_mix(docs, create_small_df(spark, weights, WEIGHTS_SCHEMA))
    assert Counter(plan.select("doc_id", "size", "copies").collect()) == Counter(
        [(1, 2, 3)] * 4
        + [(None, 0, 0), (2, 0, 0), (3, 0, 0), (4, 300_000, 0), (5, 1, 3)]
    )
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 12, 5: 3}
    assert_passthrough_columns_preserved(mixed, *passthrough_columns)


def test_mix_follows_plan_and_shuffles_only_above_broadcast_threshold(
    skewed, with_conf
):
    plan = plan_mix(skewed, assign_cyclic_weights(skewed))
    with with_conf({"spark.sql.autoBroadcastJoinThreshold": -1}):
        for broadcast_bytes, expect_shuffle in ((1 << 20, False), (1000, True)):
            mixed = apply_mix(skewed, plan, broadcast_bytes)
            assert ("hashpartitioning" in get_physical_plan(mixed)) == expect_shuffle
            assert Counter(
                row.doc_id for row in mixed.collect()
            ) == count_planned_copies(plan)


def test_duplicate_rows_with_different_rounding_preserve_total_copies(spark):
    docs = create_small_df(
        spark, [(1, "a", "x")] * 20 + [(2, "b", "y")] * 13, DOCS_SCHEMA
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    for broadcast_bytes in (1 << 20, 0):
        copy_counts = Counter(
            row.doc_id for row in apply_mix(docs, plan, broadcast_bytes).collect()
        )
        assert copy_counts == count_planned_copies(plan) == {1: 11, 2: 22}


def test_empty_input_returns_no_rows(spark):
    docs = create_small_df(spark, [], DOCS_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs))).collect() == []


def test_source_mix_meets_targets_within_tolerance(spark, larger_sample_dir):
    texts = dict(read_sample_rows(larger_sample_dir, "documents", "doc_id", "text"))
    source_groups = summarize_by_source(
        queries.source_mix(spark, larger_sample_dir)
    ).values()
    sizes = {row.doc_id: row.size for rows in source_groups for row in rows}
    assert sizes == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert sum(rows[0].target for rows in source_groups) == pytest.approx(
        sum(sizes.values())
    )
    for rows in source_groups:
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)


def test_source_mix_targets_and_rates_match_reference(spark, sample_dir):
    sizes = defaultdict(dict)
    for doc_id, source, text in read_sample_rows(sample_dir, "documents", *DOCS_SCHEMA):
        sizes[source][doc_id] = len(text.encode().split())
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}

    def solve_by_bisection(allocate, target, low, high):
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (
                (middle, high)
                if sum(allocate(middle).values()) < target
                else (low, middle)
            )
        return allocate(high)

    def allocate_to_sources(scale):
        return {
            source: min(3 * totals[source], scale * weights[source]) for source in sizes
        }

    def allocate_to_documents(doc_sizes, tilt):
        return {
            doc_id: size * min(3, math.exp(min(tilt * size, 2)))
            for doc_id, size in doc_sizes.items()
        }

    targets = solve_by_bisection(
        allocate_to_sources, sum(totals.values()), 0, sum(totals.values())
    )
    for source, rows in summarize_by_source(
        queries.source_mix(spark, sample_dir)
    ).items():
        expected = solve_by_bisection(
            partial(allocate_to_documents, sizes[source]), targets[source], -9, 2
        )
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        actual = {row.doc_id: row.size * row.rate for row in rows}
        assert actual == pytest.approx(expected, abs=2e-4 * targets[source])
