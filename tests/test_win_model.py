"""Tests for the win probability model, evaluated on held-out opportunities."""

import math
import random

from reportloom import Store
from reportloom.plans.sales import funnel_win_model, weighted_funnel
from tests.compare import collect_sorted_rows


def make_opportunity(number, stage, opened_date="2025-10-01", **features):
    return {"Oportunidad": number, "Fecha": opened_date, "Etapa": stage, **features}


def test_model_beats_win_rate_baseline_on_held_out_rows(spark, sample, tmp_path):
    rng, records = random.Random(3), []
    for number in range(1200):
        channel = rng.choice(["Feria", "Web", None, "it's odd"])
        contacts = rng.choice([None, *range(9)])
        log_odds = {"Feria": 1.2, "Web": -1.2}.get(channel, 0) + 0.4 * (
            (4 if contacts is None else contacts) - 4
        )
        stage = "Ganada" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "Perdida"
        features = {
            "Origen": channel,
            "Contactos": contacts,
            "Importe": rng.choice([-5, 0, "N/D", 1e15, 900]),
        }
        records.append(
            make_opportunity(
                number, stage, rng.choice(["2025-10-01", "2026-01-01"]), **features
            )
        )
    sample.run("sales_funnel", records)
    predictions = funnel_win_model(
        spark, sample.save(tmp_path), tmp_path / "out"
    ).collect()

    train_rows, test_rows = (
        [row for row in predictions if row.split == split]
        for split in ("train", "test")
    )
    train_win_rate = sum(row.won for row in train_rows) / len(train_rows)
    model_brier = sum((row.win_probability - row.won) ** 2 for row in test_rows) / len(
        test_rows
    )
    baseline_brier = sum((train_win_rate - row.won) ** 2 for row in test_rows) / len(
        test_rows
    )
    assert model_brier < 0.85 * baseline_brier
    metrics = Store(spark, tmp_path / "out").read("evaluation").first()
    assert math.isclose(metrics.test_error, model_brier) and math.isclose(
        metrics.baseline_error, baseline_brier
    )


def test_model_beats_baseline_on_supplied_dataset(spark, data_root, tmp_path):
    funnel_win_model(spark, str(data_root / "sf0.1"), tmp_path)
    metrics = Store(spark, tmp_path).read("evaluation").first()
    assert min(metrics.train_rows, metrics.test_rows) >= 150
    assert metrics.test_error <= 0.92 * metrics.baseline_error


def test_probability_defaults_to_half_without_training_rows(spark, sample, tmp_path):
    sample.run(
        "sales_funnel",
        [
            make_opportunity(1, "Abierta"),
            make_opportunity(2, "Ganada", "2026-02-01", Contactos=9),
        ],
    )
    assert collect_sorted_rows(
        funnel_win_model(spark, sample.save(tmp_path)), "win_probability"
    ) == [(0.5,), (0.5,)]


def test_training_on_only_wins_yields_probability_between_half_and_one(
    spark, sample, tmp_path
):
    sample.run(
        "sales_funnel", [make_opportunity(1, "Ganada"), make_opportunity(2, "Abierta")]
    )
    assert all(
        0.5 < row.win_probability < 1
        for row in funnel_win_model(spark, sample.save(tmp_path)).collect()
    )


def test_open_opportunities_are_weighted_by_win_rate_of_similar_opportunities(
    spark, sample, tmp_path
):
    stages = ["Ganada"] * 30 + ["Perdida"] * 10 + ["Abierta"] * 4
    sample.run(
        "sales_funnel",
        [
            make_opportunity(number, stage, Importe=100)
            for number, stage in enumerate(stages)
        ],
    )
    (row,) = weighted_funnel(spark, sample.save(tmp_path)).collect()
    assert (
        row.opportunities,
        row.face_amount,
        row.expected_wins,
        row.expected_amount,
    ) == (4, 400, 3, 300)


def test_model_learns_rare_channels_at_high_cardinality(spark, sample, tmp_path):
    channels = [
        channel for channel in range(400) for _ in range(4 if channel >= 398 else 8)
    ]
    stages = ("Perdida", "Ganada")
    records = [
        make_opportunity(n, stages[channel % 2], Origen=f"c{channel}")
        for n, channel in enumerate(channels)
    ]
    records += [
        make_opportunity(name, "Abierta", Origen=name)
        for name in ("c398", "c399", "new")
    ]
    sample.run("sales_funnel", records)
    scored_df = funnel_win_model(spark, sample.save(tmp_path)).where("split = 'open'")
    losing_score, winning_score, unseen_score = (
        score
        for _, score in collect_sorted_rows(
            scored_df, "opportunity_id", "win_probability"
        )
    )
    assert (
        losing_score < 0.3 and winning_score > 0.7 and math.isclose(unseen_score, 0.5)
    )
