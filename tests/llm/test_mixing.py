"""Test source mixing against hand-computed targets and the integrals of the weight schedules."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from airshed.llm.mixing import (
    MixtureConfig,
    assign_schedules_round_robin,
    mix_documents,
    plan_mix,
)
from airshed.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_assigns_schedules_to_sources_in_code_point_order(spark):
    docs = documents(
        spark,
        [
            (1, "", None, source)
            for source in (None, "a", "é", "B", "", "a", "🙂", "\uffff")
        ],
    )
    weights = {
        source: schedule[0]
        for source, schedule in assign_schedules_round_robin(
            docs, [[5], [2], [1]]
        ).collect()
    }
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, "\uffff": 2, "🙂": 1, None: 5}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_layout):
    # With a 3,000-word budget, "a" is capped at 200. That raises "b" from 750 to 1,867, above its cap of 1,000.
    # The null source gets the remainder.
    sources = ["a"] * 10 + ["b"] * 50 + [None] * 139 + ["unscheduled"]
    rows = [
        (i // 2 or None, "w " * 10, None, source) for i, source in enumerate(sources)
    ]
    rows += [(900, None, None, "a"), (901, " ", None, "hollow")]
    schedules = create_small_df(
        spark,
        [("a", [5.0]), ("b", [0.0, 4.0]), (None, [1.0]), ("hollow", [9.0])],
        SCHEDULE_SCHEMA,
    )
    plan = plan_mix(
        with_conflicting_columns(documents(spark, rows)), schedules
    ).collect()

    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    sampled_words = Counter()
    for row in plan:
        assert row.taken == len(row.positions) * row.size <= 2 * row.size
        sampled_words[row.source, row.source_size, row.target] += row.taken
    assert dict(sampled_words) == {
        ("a", 100, 200): 200,
        ("b", 500, 1_000): 1_000,
        (None, 1_390, 1_800): 1_800,
        ("hollow", 0, 0): 0,
        ("unscheduled", 10, 0): 0,
    }


def test_positions_follow_cumulative_schedule(spark):
    weights_by_source = {
        "rising": [0.0, 4.0],
        "paused": [6.0, 0.0, 0.0, 3.0],
        "level": [1.5, 1.5],
    }
    texts = [*EDGE_CASE_TEXTS, *("w " * (1 + i % 37) for i in range(300)), "w " * 500]
    docs = documents(
        spark,
        [
            (i, text, None, list(weights_by_source)[i % 3])
            for i, text in enumerate(texts)
        ],
    )
    schedules = create_small_df(spark, weights_by_source.items(), SCHEDULE_SCHEMA)
    mixed = mix_documents(docs, schedules).collect()

    assert [row.position for row in mixed] == sorted(row.position for row in mixed)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    by_source = defaultdict(list)
    for row in mixed:
        assert row.size == len(split_words(row.text)) > 0
        by_source[row.source].append(row)
    grid = np.linspace(0, 1, 30_001)
    for source, rows in by_source.items():
        weights = np.interp(
            (grid[1:] + grid[:-1]) / 2,
            np.linspace(0, 1, len(weights_by_source[source])),
            weights_by_source[source],
        )
        cumulative_target = (
            np.r_[0, np.cumsum(weights)] / weights.sum() * rows[0].target
        )
        sizes = np.array([row.size for row in rows])
        scheduled_words = np.interp(
            [row.position for row in rows], grid, cumulative_target
        )
        np.testing.assert_allclose(
            scheduled_words, np.cumsum(sizes) - sizes / 2, atol=1e-3
        )
        assert abs(sizes.sum() - rows[0].target) <= sizes.max() / 2
        assert [row.epoch for row in rows] == sorted(row.epoch for row in rows)

    rerun_rows = (
        mix_documents(with_conflicting_columns(docs.repartition(5)), schedules)
        .select("doc_id", "position")
        .collect()
    )
    assert rerun_rows == [(row.doc_id, row.position) for row in mixed]


def test_heavily_duplicated_row_is_spread_across_epoch(spark, either_layout):
    docs = documents(
        spark, [*[(None, "same text")] * 300, *((i, f"text {i}") for i in range(300))]
    )
    schedules = create_small_df(spark, [(None, [1.0])], SCHEDULE_SCHEMA)
    config = MixtureConfig(max_adjacent_repeats=10)
    mixed = (
        mix_documents(docs, schedules, config).select("doc_id", "position").collect()
    )

    assert [row.position for row in mixed] == pytest.approx(
        (np.arange(900) + 0.5) / 900
    )
    assert Counter(row.doc_id for row in mixed[:600]) == Counter(
        [*[None] * 300, *range(300)]
    )
    duplicates_per_hundred = (
        np.array([row.doc_id is None for row in mixed]).reshape(-1, 100).sum(axis=1)
    )
    assert 30 <= duplicates_per_hundred.min() and duplicates_per_hundred.max() <= 70
    assert (
        mix_documents(with_conflicting_columns(docs.repartition(7)), schedules, config)
        .select("doc_id", "position")
        .collect()
        == mixed
    )


def test_omitting_text_does_not_change_plan(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a b"), (None, "a b")])
    )
    schedules = create_small_df(spark, [(None, [1.0, 3.0])], SCHEDULE_SCHEMA)
    with_text, without_text = (
        plan_mix(docs, schedules, keep_text=keep_text).orderBy("doc_id", "positions")
        for keep_text in (True, False)
    )
    assert without_text.collect() == with_text.drop("text").collect()


def test_uses_size_column_and_caps_large_budget_at_max_epochs(spark):
    docs = documents(spark, [(1, "abc", None, "a"), (2, "abcde", None, "b")])
    schedules = create_small_df(spark, [("a", [1.0]), ("b", [7.0])], SCHEDULE_SCHEMA)
    plan = plan_mix(
        docs, schedules, MixtureConfig(budget=10, max_epochs=3, size_column="n_chars")
    )
    assert sorted(plan.select("doc_id", "target", "taken").collect()) == [
        (1, 9, 9),
        (2, 15, 15),
    ]


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="finite weights"):
        plan_mix(
            documents(spark, [(1, "a", None, "a")]),
            create_small_df(spark, [("a", [1.0, -1.0])], SCHEDULE_SCHEMA),
        )
