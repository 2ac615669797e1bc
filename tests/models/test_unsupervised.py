"""Test that the unsupervised models recover patterns injected into synthetic data and preserve their invariants."""

import datetime
import random

import numpy as np
import pytest

from outlay.models import anomalies, themes
from outlay.plans.published import load_published_contracts
from tests.builders import index_by_key, contract, detail_table, published_table


def test_discovers_injected_themes_without_double_counting_contract_budgets(spark):
    rain_remark = "Heavy rain stopped work near Town{0}x."
    pole_remark = "A utility pole must be moved at km {0}."
    remarks = (
        [f"{rain_remark} {rain_remark}"] * 6
        + [f"{rain_remark} {pole_remark}"] * 3
        + [pole_remark] * 2
        + [" "]
    )
    themes_df = themes.discover_themes(
        published_table(spark, *[contract(str(n), 10) for n in range(len(remarks))]),
        detail_table(
            spark,
            *[
                {"contractid": str(n), "remarks": text.format(n)}
                for n, text in enumerate(remarks)
            ],
        ),
    )
    first, second = themes_df.orderBy("theme_id").collect()
    assert "rain" in first.keywords and "pole" in second.keywords
    assert (first.project_count, first.mention_count, first.affected_budget) == (
        9,
        15,
        90,
    )
    assert (second.project_count, second.mention_count, second.affected_budget) == (
        5,
        5,
        50,
    )


def test_weather_and_right_of_way_are_separate_themes(spark, medium_dir):
    themes_pdf = themes.remark_themes(spark, medium_dir).toPandas()
    rain_ids, right_of_way_ids = (
        set(themes_pdf.theme_id[themes_pdf.example.str.contains(text)])
        for text in ("Heavy rain", "Right of way")
    )
    assert len(rain_ids) == len(right_of_way_ids) == 1 and rain_ids != right_of_way_ids
    np.testing.assert_allclose(themes_pdf.groupby("theme_id").budget_share.sum(), 1)


def test_returns_no_themes_without_remarks(spark):
    assert (
        themes.discover_themes(
            published_table(spark, contract()), detail_table(spark)
        ).collect()
        == []
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(0)

    def build_contract(contract_id, scale=1):
        budget = rng.randint(800, 1200) * scale
        progress = rng.randint(30, 70)
        completion_date = datetime.date(2022, 3, 1) + datetime.timedelta(
            days=rng.randint(-40, 40)
        )
        amount_paid = int(budget * (progress + rng.randint(-5, 5)) / 100)
        return contract(
            contract_id,
            budget,
            progress=float(progress),
            amount_paid=amount_paid,
            completion_date=completion_date,
        )

    anomalous_contracts = [
        build_contract("price", scale=500),
        build_contract("payments") | {"amount_paid": 5000},
        build_contract("duration") | {"completion_date": datetime.date(2021, 3, 3)},
    ]
    contracts_df = published_table(
        spark, *[build_contract(str(n)) for n in range(300)], *anomalous_contracts
    )
    scored_df = anomalies.score_contracts(contracts_df, detail_table(spark))
    reasons = index_by_key(
        scored_df.where("audit_rank <= 3"), "contract_id", "main_reason"
    )
    assert reasons.keys() == {"price", "payments", "duration"}
    assert all(
        reason.startswith(contract_id) for contract_id, reason in reasons.items()
    )


def test_edge_case_contracts_get_finite_scores_and_unique_ranks(spark, awkward_dir):
    scores_pdf = (
        anomalies.unusual_contract_scores(spark, awkward_dir)
        .toPandas()
        .sort_values("audit_rank")
    )
    assert list(scores_pdf.audit_rank) == list(
        range(1, load_published_contracts(spark, awkward_dir).count() + 1)
    )
    assert (
        np.isfinite(scores_pdf.score).all() and scores_pdf.score.is_monotonic_decreasing
    )


def test_counts_every_sentence_and_assigns_rare_topic_its_own_theme(spark):
    remarks = [
        "Heavy rain stopped the work. " * 1000,
        "Fossils unearthed. Fossils unearthed!",
        "Zebra. It is. 42. ?",
    ]
    themes_df = themes.discover_themes(
        published_table(spark, *[contract(str(n)) for n in range(3)]),
        detail_table(
            spark,
            *[
                {"contractid": str(n), "remarks": text}
                for n, text in enumerate(remarks)
            ],
        ),
    )
    assert index_by_key(themes_df, "keywords", "mention_count") == {
        "heavy, rain, stopped, work": 1000,
        "fossils, unearthed": 2,
        themes.NO_KEYWORDS: 4,
    }
