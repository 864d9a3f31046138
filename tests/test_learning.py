"""Tests that models perform well on holdout data and that holdout data does not leak into training."""

import random

import pytest
from pyspark.sql import functions as F

from rosterflow.learning.anomalies import learn_ingest_anomalies
from rosterflow.learning.country import CountryModel, learn_missing_country
from rosterflow.learning.evaluation import compute_holdout_metrics
from rosterflow.learning.same_person import (
    SamePersonModel,
    generate_candidate_pairs,
    compare_pairs,
    learn_same_person,
    score_similar_users,
)
from rosterflow.plans.duplicates import similar_name_pairs
from rosterflow.schema import DATA_FIELDS
from rosterflow.sources.recorded import read_table
from tests import awkward
from tests.support import (
    at,
    create_data_folder,
    create_df,
    message,
    records,
    collect_sorted_tuples,
    uid,
    user,
)

PAIR_COLUMNS = ("id_a", "id_b")


def test_metrics_include_only_labelled_holdout_rows(spark):
    rows = [(True, "a", "a"), (True, "a", "a"), (True, "a", "b"), (True, "b", None)]
    rows += [(True, None, "a"), (False, "b", "b")]
    scored_df = spark.createDataFrame(
        rows, "held_out boolean, truth string, guess string"
    )
    assert collect_sorted_tuples(
        compute_holdout_metrics(scored_df, "truth", "guess")
    ) == [(4, 0.5, pytest.approx(1 / 3))]


def test_same_person_model_recall_on_holdout_pairs(spark, recorded_data):
    scored_df = learn_same_person(spark, recorded_data)
    assert (
        compute_holdout_metrics(scored_df, "same_person", "predicted")
        .first()
        .mean_recall
        >= 0.9
    )
    for score, predicted in collect_sorted_tuples(scored_df, "score", "predicted"):
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_scores_are_independent_of_holdout_labels_and_id_order(
    spark, awkward_data, tmp_path
):
    tables = awkward.tables()
    for pair in tables["pair_reviews"]:
        pair["id_a"], pair["id_b"] = pair["id_b"], pair["id_a"]
        if pair["held_out"]:
            pair["same_person"] = not pair["same_person"]
    input_dirs = (awkward_data, create_data_folder(tmp_path, **tables))
    before, after = (
        dict(
            collect_sorted_tuples(
                learn_same_person(spark, input_dir), "review_id", "score"
            )
        )
        for input_dir in input_dirs
    )
    assert len(before) == 50 and after == pytest.approx(before)


def test_single_class_training_gives_all_pairs_neutral_score(spark, tmp_path):
    pairs = [
        {
            "review_id": review_id,
            "id_a": uid(1),
            "id_b": uid(2),
            "same_person": label,
            "held_out": label is False,
        }
        for review_id, label in enumerate([True, False, None])
    ]
    scored_df = learn_same_person(
        spark,
        create_data_folder(
            tmp_path, stored_users=[user(1), user(2)], pair_reviews=pairs
        ),
    )
    assert collect_sorted_tuples(scored_df, "score", "predicted") == [(0.5, True)] * 3


def test_reloaded_same_person_model_gives_same_scores_on_unlabelled_pairs(
    spark, awkward_data, workspace
):
    features_df = compare_pairs(
        *(
            read_table(spark, awkward_data, table)
            for table in ("pair_reviews", "stored_users")
        )
    )
    model = SamePersonModel.fit(features_df)
    model.save(spark, workspace.path("model"))
    loaded_model = SamePersonModel.load(spark, workspace.path("model"))
    assert collect_sorted_tuples(
        loaded_model.score(features_df.drop("same_person")), "score"
    ) == collect_sorted_tuples(model.score(features_df), "score")


def test_similar_user_scores_agree_with_holdout_labels(spark, recorded_data, workspace):
    learn_same_person(spark, recorded_data, workspace.root)
    trained_scores, loaded_scores = (
        {
            (a, b): score
            for a, b, score in collect_sorted_tuples(
                score_similar_users(spark, recorded_data, model_path),
                *PAIR_COLUMNS,
                "score",
            )
        }
        for model_path in (None, workspace.path("model"))
    )
    assert loaded_scores == pytest.approx(trained_scores, abs=1e-3)
    first_id_by_profile = {}
    stored_users = collect_sorted_tuples(
        read_table(spark, recorded_data, "stored_users"), "id", *DATA_FIELDS
    )
    representative_ids = {
        row[0]: first_id_by_profile.setdefault(row[1:], row[0]) for row in stored_users
    }
    similar_pairs = collect_sorted_tuples(
        similar_name_pairs(spark, recorded_data), *PAIR_COLUMNS
    )
    assert sorted(trained_scores) == [
        (a, b)
        for a, b in similar_pairs
        if representative_ids[a] == a and representative_ids[b] in (a, b)
    ]
    holdout_df = read_table(spark, recorded_data, "pair_reviews").where(
        "held_out AND same_person IS NOT NULL"
    )
    labels = {
        tuple(sorted(pair)): label
        for *pair, label in collect_sorted_tuples(
            holdout_df, *PAIR_COLUMNS, "same_person"
        )
    }
    is_correct = [
        (trained_scores[pair] >= 0.5) == labels[pair]
        for pair in trained_scores.keys() & labels.keys()
    ]
    assert len(is_correct) >= 20 and sum(is_correct) >= 0.85 * len(is_correct)


def test_duplicate_profiles_generate_one_candidate_pair_each(spark):
    fields = {"first_name": "Ann", "last_name": "Lee", "post_code": "1"}
    users = [*(user(n, **fields) for n in range(300)), user(300, **fields, phone="2")]
    assert collect_sorted_tuples(
        generate_candidate_pairs(create_df(spark, "stored_users", users))
    ) == [(uid(0), uid(n)) for n in range(1, 301)]


def test_country_model_is_accurate_and_calibrated_on_holdout_users(
    spark, recorded_data
):
    predictions_df = learn_missing_country(spark, recorded_data)
    accuracy = (
        compute_holdout_metrics(predictions_df, "known_country", "predicted_country")
        .first()
        .accuracy
    )
    assert accuracy >= 0.85
    assert predictions_df.where("held_out").agg(F.avg("confidence")).first()[
        0
    ] == pytest.approx(accuracy, abs=0.08)
    assert (
        predictions_df.dropna(subset=["predicted_country", "confidence"]).count()
        == predictions_df.count()
    )


def test_holdout_addresses_do_not_affect_predictions(spark, awkward_data, tmp_path):
    users = [
        (
            row | {"address": "moved, Elsewhere"}
            if row["id"].endswith(tuple("0123"))
            else row
        )
        for row in awkward.tables()["stored_users"]
    ]
    input_dirs = (awkward_data, create_data_folder(tmp_path, stored_users=users))
    columns = ("id", "predicted_country", "confidence")
    before, after = (
        collect_sorted_tuples(learn_missing_country(spark, input_dir), *columns)
        for input_dir in input_dirs
    )
    assert before == after and len(before) == len(users)
    assert all(0 <= confidence <= 1 for *_, confidence in before)


@pytest.mark.parametrize(
    ("country", "prediction"), [("Ostia", ("Ostia", 1.0)), (None, (None, None))]
)
def test_reloaded_country_model_handles_one_or_zero_classes(
    spark, workspace, country, prediction
):
    users_df = create_df(spark, "stored_users", [user(1), user(2, phone="555")])
    model = CountryModel.fit(
        users_df.withColumn("known_country", F.lit(country).cast("string"))
    )
    model.save(workspace.path("model"))
    predictions_df = CountryModel.load(spark, workspace.path("model")).predict(users_df)
    assert (
        collect_sorted_tuples(predictions_df, "predicted_country", "confidence")
        == [prediction] * 2
    )


def test_country_model_handles_high_cardinality_labels(spark, tmp_path):
    users = [
        user(16 * n + 8, address=f"Row, Land {n}", phone=f"{n:09b}".replace("0", "-"))
        for n in range(300)
    ]
    predictions_df = learn_missing_country(
        spark, create_data_folder(tmp_path, stored_users=users)
    )
    assert collect_sorted_tuples(
        predictions_df, "known_country", "predicted_country"
    ) == sorted((f"Land {n}",) * 2 for n in range(300))


def test_flags_every_hour_of_ten_day_outage(spark, tmp_path):
    active_hours = [*range(72), *range(72 + 240, 72 + 240 + 48)]
    messages = [
        message(30 * hour + n, {"id": uid(n)}, time=at(hours=hour))
        for hour in active_hours
        for n in range(30)
    ]
    anomalies_df = learn_ingest_anomalies(
        spark, create_data_folder(tmp_path, topic_messages=messages)
    ).where("anomalous")
    expected = [(at(hours=hour), 0, 30) for hour in range(72, 72 + 240)]
    assert (
        collect_sorted_tuples(
            anomalies_df, "hour_start", "messages", "expected_messages"
        )
        == expected
    )


def test_flags_injected_anomalies_but_not_daily_peak(spark, tmp_path):
    rng, messages = random.Random(5), []
    injected_anomalies = {30: "messages", 72: "messages", 100: "reject_share"}
    injected_anomalies |= {150: "null_share.email", 200: "mean_payload_bytes"}
    for hour in range(12 * 24):
        baseline_count = 200 if hour % 24 == 0 else 30
        for _ in range(
            {30: 150, 72: 0}.get(
                hour, int(rng.gauss(baseline_count, baseline_count**0.5))
            )
        ):
            text = "x" * rng.randint(5, 30 if hour == 200 else 9)
            payload = {"id": uid(len(messages)), **dict.fromkeys(DATA_FIELDS, text)}
            if rng.random() < (0.6 if hour == 100 else 0.03):
                payload["id"] = payload["id"].replace("-", "?")
            if rng.random() < (0.8 if hour == 150 else 0.05):
                payload["email"] = None
            messages.append(
                message(len(messages), payload, time=at(hours=hour + rng.random()))
            )

    hourly_rows = records(
        learn_ingest_anomalies(
            spark, create_data_folder(tmp_path, topic_messages=messages)
        )
    )
    detected_anomalies = {
        row["hour_start"]: row["unusual_metrics"].split(",")
        for row in hourly_rows
        if row["anomalous"]
    }
    assert len(hourly_rows) == 12 * 24
    assert detected_anomalies.keys() == {at(hours=hour) for hour in injected_anomalies}
    assert all(
        metric in detected_anomalies[at(hours=hour)]
        for hour, metric in injected_anomalies.items()
    )


def test_outlier_timestamp_does_not_lower_volume_baseline(spark, tmp_path):
    messages = [
        message(n, {"id": uid(n)}, time=at(hours=n // 20)) for n in range(20 * 24 * 20)
    ]
    messages.append(message(len(messages), {"id": uid(0)}, time=at(days=-19_000)))
    hourly_rows = records(
        learn_ingest_anomalies(
            spark, create_data_folder(tmp_path, topic_messages=messages)
        )
    )
    actual = [
        (row["expected_messages"], row["anomalous"])
        for row in hourly_rows
        if row["hour_start"] >= at(0)
    ]
    assert actual == [(20, False)] * (20 * 24)
