"""Evaluate the ML models on held-out rows. All texts defined here, including typos, are synthetic."""

from collections import Counter

import pandas as pd
import pytest

from duewise.functions.patterns import VALID_LABELS
from duewise.plans import predictions
from duewise.sql_specs import load_sql_spec
from tests.support import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    day,
    parse_timestamp,
    read_rows,
    make_schedule,
    write_tables,
)

RULE_PLACEMENT_EDGE_CASES = [
    "Fortnightly on Monday effective 02-Jun-25. Report is due to the desk",
    "Effective 02-Jun-25, fortnightly on Monday",
    "Acct. review fortnightly on Monday",
    "See the notes. " * 500 + "Fortnightly effective 2 June 2025 on Monday",
]


@pytest.fixture(scope="module")
def before_june_dir(sample_dir, tmp_path_factory):
    """Write a snapshot of the sample tables with completions through the end of May."""
    return write_tables(
        tmp_path_factory.mktemp("before_june"),
        schedules=read_rows(sample_dir, "schedules"),
        business_dates=read_rows(sample_dir, "business_dates"),
        completions=[
            row
            for row in read_rows(sample_dir, "completions")
            if row[2] and row[2].month < 6
        ],
    )


def test_labels_are_predicted_for_unseen_schedules(spark, sample_dir):
    schedules = read_rows(sample_dir, "schedules")
    unseen_ids = {
        row[0] for row in schedules if row[3] not in VALID_LABELS or row[6].year >= 2025
    }
    predicted_pdf = predictions.predict_frequency_label(spark, sample_dir).toPandas()
    assert sorted(predicted_pdf.schedule_id) == sorted(unseen_ids)
    assert (
        predicted_pdf.predicted_frequency.isin(VALID_LABELS).all()
        and predicted_pdf.confidence.between(0, 1).all()
    )
    assert predicted_pdf.is_test.equals(predicted_pdf.frequency.isin(VALID_LABELS))
    held_out_pdf = predicted_pdf[predicted_pdf.is_test]
    assert (held_out_pdf.frequency == held_out_pdf.predicted_frequency).mean() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    train_rows = [make_schedule(n, "every day", frequency="Daily") for n in range(5)]
    test_rows = [
        (n, 1, "A", "Annually", "EVERY DAY", None, parse_timestamp("2025-01-01"))
        for n in range(5, 100)
    ]
    predicted_df = predictions.predict_frequency_label(
        spark, write_tables(tmp_path, schedules=train_rows + test_rows)
    )
    assert to_multiset(predicted_df.select("predicted_frequency")) == {("Daily",): 95}


def test_lateness_risk_meets_auc_threshold_without_data_leakage(
    spark, sample_dir, before_june_dir
):
    risk_df = predictions.predict_late_occurrences(spark, sample_dir)
    outcomes_sql = f"""
        SELECT schedule_id, occurrence_date, outcome <> 'on_time' AS slipped
        FROM ({load_sql_spec("reconcile_completions")})
        WHERE month(occurrence_date) = 6
            AND schedule_id IN (SELECT schedule_id FROM completions WHERE completed_at < '2025-06-01')
    """
    assert_matches_sql(risk_df.drop("risk"), outcomes_sql, sample_dir)

    risk_pdf = risk_df.toPandas()
    n_positive = risk_pdf.slipped.sum()
    mann_whitney_u = (
        risk_pdf.risk.rank()[risk_pdf.slipped].sum() - n_positive * (n_positive + 1) / 2
    )
    assert mann_whitney_u / (n_positive * (len(risk_pdf) - n_positive)) > 0.72
    assert risk_pdf.risk.mean() == pytest.approx(risk_pdf.slipped.mean(), abs=0.05)

    snapshot_risk_df = predictions.predict_late_occurrences(spark, before_june_dir)
    assert to_multiset(snapshot_risk_df.drop("slipped")) == to_multiset(
        risk_df.drop("slipped")
    )


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, sample_dir, before_june_dir
):
    forecast_df = predictions.forecast_daily_completions(spark, sample_dir)
    daily_counts = Counter(
        row[2].date() for row in set(read_rows(sample_dir, "completions")) if row[2]
    )
    baseline_mean = (
        sum(count for date, count in daily_counts.items() if date.month < 6) / 151
    )
    forecast_rows = sorted(forecast_df.collect())
    june_dates = [day(f"2025-06-{day_of_month:02}") for day_of_month in range(1, 31)]
    assert [row[:2] for row in forecast_rows] == [
        (date, daily_counts[date]) for date in june_dates
    ]
    total_abs_error = sum(abs(row.n_actual - row.n_forecast) for row in forecast_rows)
    assert total_abs_error < 0.35 * sum(
        abs(row.n_actual - baseline_mean) for row in forecast_rows
    )

    snapshot_forecast_df = predictions.forecast_daily_completions(
        spark, before_june_dir
    )
    assert to_multiset(snapshot_forecast_df.drop("n_actual")) == to_multiset(
        forecast_df.drop("n_actual")
    )


def test_clusters_equivalent_texts_across_subjects_typos_and_languages(spark, tmp_path):
    expected_clusters = [
        {
            "Occurs fortnightly on Monday effective 02-Jun-25": 9,
            "Cash sweep: occurs every other week on Friday. Ask the desk": 1,
            "RUNS FORTNIGTHLY ON MONDAY": 1,
            **dict.fromkeys(RULE_PLACEMENT_EDGE_CASES, 1),
        },
        {
            "Occurs le 30 de chaque mois": 2,
            "Valuation runs 毎月28日に実施": 1,
            "Due am 3 jeden Monats": 1,
            "Occurs am 3. jeden Monats": 1,
        },
        {
            "Occurs a single time": 1,
            "Occurs once": 1,
            "Repeats one time only until 01-Jul-25": 1,
        },
        {"Occurs when the desk asks": 1, "Occurs whenever the trading desk asks": 1},
        {"Occurs twice a month": 1},
    ]
    input_rows = [
        (text,)
        for cluster in expected_clusters
        for text, count in cluster.items()
        for _ in range(count)
    ]
    data_dir = write_tables(
        tmp_path, recurrence_texts=[*input_rows, (None,), ("Occurs every day",)]
    )
    clustered_df = predictions.cluster_unknown_texts(spark, data_dir).drop(
        "cluster_wording", "meaning"
    )
    assert to_multiset(clustered_df) == Counter(
        (text, count, cluster_no, sum(cluster.values()))
        for cluster_no, cluster in enumerate(expected_clusters, start=1)
        for text, count in cluster.items()
    )


def test_each_unknown_text_is_assigned_to_exactly_one_cluster(spark, awkward_dir):
    unknown_texts_sql = f"""
        SELECT recurrence_text, count(*) AS n_rows FROM ({load_sql_spec("text_templates")})
        WHERE pattern_type = 'unknown' GROUP BY ALL
    """
    clustered_df = predictions.cluster_unknown_texts(spark, awkward_dir)
    assert_matches_sql(
        clustered_df.select("recurrence_text", "n_rows"), unknown_texts_sql, awkward_dir
    )


def test_rules_are_proposed_for_free_text(spark, sample_dir, tmp_path):
    cases = {
        "fortnightly on Thursday": ("weekly", 2, "2025-03-13"),
        "every Sunday": ("weekly", 1, "2025-03-09"),
        "cada semana el martes": ("weekly", 1, "2025-03-11"),
        "every weekday": ("business_daily", 1, "2025-03-10"),
        "every 20 days": ("daily", 20, "2025-03-08"),
        "le 30 de chaque mois": ("monthly_day", 1, "2025-03-30"),
        "毎月５日に実施": ("monthly_day", 1, "2025-04-05"),
        "am 3. jeden Monats": ("monthly_day", 1, "2025-04-03"),
        "il 20 di ogni mese": ("monthly_day", 1, "2025-03-20"),
        "solo una volta": ("one_time", 1, "2025-03-08"),
        "n/a": ("unknown", None, None),
        "every August 28": ("monthly_day", 12, "2025-08-28"),
        "at each quarter close": ("monthly_day", 3, "2025-03-31"),
        "the second Friday of every month": ("nth_weekday", 1, "2025-03-14"),
        "the last Monday of every month": ("nth_weekday", 1, "2025-03-31"),
        "the third business day of every month": ("nth_business", 1, "2025-04-03"),
        "day -3 of every month": ("monthly_day", 1, None),
        "when the desk asks": ("irregular", None, None),
        "every 2 weeks on demand": ("weekly", 2, "2025-03-12"),
    }
    with connect_duckdb(sample_dir) as connection:
        columns = "schedule_id, kind, every_n, derived_date"
        parsed = connection.sql(load_sql_spec("resolved")).filter(
            "status = 'ok' AND contains(t, 'occurs day')"
        )
        ground_truth = {
            row[0]: row[1:]
            for row in parsed.select(columns).order("1").limit(150).fetchall()
        }

    def inject_typo(row):
        position = row[4].lower().index("occurs day") + 7 + row[0] % 14
        if row[4][position].isdigit():
            position -= 3
        return (*row[:3], None, row[4][:position] + "q" + row[4][position:], *row[5:])

    schedules = [
        inject_typo(row) if row[0] in ground_truth else row
        for row in read_rows(sample_dir, "schedules")
    ]
    schedules += [
        make_schedule(-n, f"Occurs {rule} effective 08-Mar-25")
        for n, rule in enumerate(cases, start=1)
    ]
    # The glossary has no Italian entries, so the model can only learn these phrases from labelled schedules.
    schedules += [
        make_schedule(-100 - n, f"Occurs il {n} di ogni mese", frequency="Monthly")
        for n in range(1, 16)
    ]
    schedules += [
        make_schedule(-200 - n, "Occurs solo una volta", frequency="One-Time")
        for n in range(15)
    ]
    schedules += [
        make_schedule(-300 - n, text, "2025-06-02")
        for n, text in enumerate(RULE_PLACEMENT_EDGE_CASES)
    ]
    wednesdays = [
        parse_timestamp(f"2025-04-{day_of_month}")
        for day_of_month in ("09", "23", "30")
    ]
    data_dir = write_tables(
        tmp_path,
        schedules=schedules,
        business_dates=[
            (ts.date(),) for ts in pd.bdate_range("2025-01-01", "2025-12-31")
        ],
        completions=[
            (n, -len(cases), completed_at, completed_at)
            for n, completed_at in enumerate(wednesdays)
        ],
    )
    proposals = {
        row.schedule_id: row
        for row in predictions.interpret_free_text(spark, data_dir).collect()
    }

    def get_proposed_rule(schedule_id):
        row = proposals[schedule_id]
        return row.kind, row.every_n, row.derived_date

    for n, (kind, every_n, first_date) in enumerate(cases.values(), start=1):
        assert get_proposed_rule(-n) == (kind, every_n, first_date and day(first_date))
    assert proposals[-len(cases)].basis == "sign_offs"
    assert {
        get_proposed_rule(-300 - n) for n in range(len(RULE_PLACEMENT_EDGE_CASES))
    } == {("weekly", 2, day("2025-06-02"))}
    matches = [
        get_proposed_rule(schedule_id) == ground_truth[schedule_id]
        for schedule_id in ground_truth
        if schedule_id in proposals
    ]
    assert len(matches) > 100 and sum(matches) > 0.9 * len(matches)


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_frequency_label,
        predictions.predict_late_occurrences,
        predictions.cluster_unknown_texts,
        predictions.interpret_free_text,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_forecast_is_zero_without_history(spark, empty_dir):
    forecast_df = predictions.forecast_daily_completions(spark, empty_dir)
    assert to_multiset(forecast_df.drop("forecast_date")) == {(0, 0.0): 30}
