"""Tests for training checks, model persistence and scoring, using small models on edge-case data."""

import math
import shutil
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from boardcast.errors import ModelNotFoundError, InsufficientDataError, SourceError
from boardcast.jobs.diagnose import diagnose_bundle, plan_backlog, replay_predictions
from boardcast.jobs.score import (
    read_responses,
    score_basic_requests,
    score_extended_requests,
)
from boardcast.jobs.train import publish_basic_model, publish_bundle
from boardcast.models.basic import BasicModel, BoostingSettings
from boardcast.models.bundle import ModelBundle
from boardcast.models.effort import NetworkSettings
from boardcast.models.forest import ForestSettings
from boardcast.models.scoring import diagnose_assignees, score_imports, score_slots
from boardcast.operators.candidates import with_advice_and_rank, flatten_responses
from boardcast.operators.extended_features import FEATURE_NAMES, build_request_slots
from boardcast.operators.history import HISTORY_COLUMNS
from boardcast.operators.lifecycle import LIFECYCLE_TABLES
from boardcast.operators.requests import accepted, validate_extended
from boardcast.operators.training_sets import prepare_extended_tasks
from boardcast.plans.boards_sql import LIFECYCLE_CTE
from boardcast.plans.features_sql import (
    AUDIT_FEATURE_EXPLANATION,
    FEATURE_CATALOG,
    IMPORTED_TASK_FEATURES,
)
from boardcast.plans.training_data_sql import EXTENDED_TRAINING_SET
from boardcast.sources.folder import FolderSource
from boardcast.sources.versions import DraftVersion, resolve_current_folder
from boardcast.streaming import moves as move_streams
from boardcast.streaming import scoring as scoring_streams
from boardcast.streaming.intake import QUARANTINE
from boardcast.streaming.moves import track_assignee_history
from boardcast.streaming.scoring import serve_basic, serve_extended, serve_extended_live
from boardcast.streaming.store import read_table
from tests.brute_force import read_valid_requests
from tests.comparison import (
    assert_same_rows,
    run_duckdb_query,
    collect_by_key,
    collect_records,
)
from tests.mishaps import run_with_injected_failures
from tests.tables import (
    BOARD_COLUMNS,
    add_file,
    january_datetime,
    move,
    read_rows,
    make_request,
    task,
    write_tables,
)

SMALL_FOREST = ForestSettings(trees=12)
SHORT_TRAINING = NetworkSettings(most_passes=3)


@pytest.fixture(scope="module")
def source(spark, awkward):
    return FolderSource(spark, awkward)


@pytest.fixture(scope="module")
def basic(source, tmp_path_factory):
    path, output = (str(tmp_path_factory.mktemp(name)) for name in ("model", "answers"))
    trained = publish_basic_model(source, path, BoostingSettings(trees=4))
    responses_df = score_basic_requests(path, source.read("basic_requests"), output)
    return SimpleNamespace(
        path=path, trained=trained, output=output, answers=responses_df
    )


@pytest.fixture(scope="module")
def extended(source, tmp_path_factory):
    path, output = (
        str(tmp_path_factory.mktemp(name)) for name in ("bundle", "responses")
    )
    trained = publish_bundle(source, path, SMALL_FOREST, SHORT_TRAINING)
    slots_df = score_extended_requests(
        path, source.read("extended_requests"), source, output
    )
    return SimpleNamespace(path=path, trained=trained, output=output, slots=slots_df)


def query_lifecycle_table(folder, table="lifecycle"):
    return run_duckdb_query(folder, f"{LIFECYCLE_CTE} SELECT * FROM {table}")


def write_finished_board(folder, on_time, late):
    ids = range(on_time + late)
    transitions = [
        move(task_id, 12, january_datetime(9 if task_id < late else 2))
        for task_id in ids
    ]
    return write_tables(
        folder,
        tasks=[*map(task, ids)],
        transitions=transitions,
        board_columns=BOARD_COLUMNS,
    )


def test_training_raises_on_insufficient_data(spark, tmp_path):
    source = FolderSource(spark, write_finished_board(tmp_path, on_time=9, late=0))
    with pytest.raises(InsufficientDataError, match="both late and on-time"):
        publish_basic_model(source, str(tmp_path / "model"))
    with pytest.raises(InsufficientDataError, match="there are 9"):
        publish_bundle(source, str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


@pytest.mark.parametrize("late", [0, 1])
def test_too_few_late_tasks_skip_calibration_with_warning(
    spark, tmp_path, caplog, late
):
    source = FolderSource(spark, write_finished_board(tmp_path, on_time=10, late=late))
    trained = publish_bundle(
        source, str(tmp_path / "bundle"), SMALL_FOREST, SHORT_TRAINING
    )
    assert "calibration skipped" in caplog.text
    assert trained.report["calibration_folds"] == 0
    assert (
        len(trained.report["classes"]) == 4
        and len(trained.report["top_features"]) == 10
    )
    assert all(0 <= row["risk"] <= 1 for row in collect_records(trained.predictions))
    assert ModelBundle.load(spark, str(tmp_path / "bundle")).risk.sigmoids is None


def test_training_handles_tasks_without_text(spark, tmp_path):
    source = FolderSource(spark, write_finished_board(tmp_path, on_time=10, late=10))
    trained = publish_basic_model(
        source, str(tmp_path / "model"), BoostingSettings(trees=2)
    )
    assert trained.report["confusion"]["f1"] == 1


def test_load_reports_all_missing_artifacts(spark, extended, tmp_path):
    ignore_artifacts = shutil.ignore_patterns("forest-2", "flags", "assignees")
    shutil.copytree(
        resolve_current_folder(spark, extended.path),
        tmp_path / "damaged",
        ignore=ignore_artifacts,
    )
    with pytest.raises(
        ModelNotFoundError,
        match="classifier/forest-2/data, regressor/flags, assignees$",
    ):
        ModelBundle.load(spark, str(tmp_path / "damaged"))
    with pytest.raises(
        ModelNotFoundError, match="classifier.*regressor.*feature_names.*assignees"
    ):
        ModelBundle.load(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ModelNotFoundError, match="encodings.json, classifier"):
        BasicModel.load(spark, str(tmp_path / "nowhere"))


def test_every_basic_request_is_scored_or_quarantined(spark, awkward, basic):
    valid_requests = read_valid_requests(awkward, "basic")
    responses = collect_by_key(basic.answers, "request_id")
    quarantine_df = spark.read.parquet(
        f"{resolve_current_folder(spark, basic.output)}/quarantine"
    )
    all_ids = {row["request_id"] for row in read_rows(awkward, "basic_requests")}
    assert (
        responses.keys()
        == valid_requests.keys()
        == all_ids - collect_by_key(quarantine_df, "request_id").keys()
    )
    for request_id, response in responses.items():
        risk = response["risk"]
        assert 0 <= risk <= 1
        urgency = (risk > 0.5) + (risk > 0.7)
        assert response["suggestion"] == ["ok", "revisar", "subir_prioridad"][urgency]
        assert response["assignee_id"] == valid_requests[request_id]["assignee_id"]


def test_basic_scoring_is_case_insensitive(basic):
    inputs_df = basic.trained.inputs
    lowercase_scores_df = basic.trained.model.score(
        inputs_df.withColumn("full_text", F.lower("full_text"))
    )
    assert_same_rows(
        lowercase_scores_df.select("task_id", "risk"),
        basic.trained.predictions.select("task_id", "risk"),
    )


def test_extended_responses_are_consistent_with_scores(spark, awkward, extended):
    slots = collect_by_key(
        with_advice_and_rank(extended.slots, "request_id"), "request_id", "slot"
    )
    responses = collect_by_key(read_responses(spark, extended.output), "request_id")
    valid_requests = read_valid_requests(awkward, "extended")
    assert responses.keys() == valid_requests.keys()

    for request_id, request in valid_requests.items():
        assignee_ids = [request["assignee_id"], *(request["candidates"] or [])]
        current, *candidates = rows = [
            slots.pop((request_id, slot)) for slot in range(len(assignee_ids))
        ]
        assert [row["assignee_id"] for row in rows] == assignee_ids
        scores = {(row["assignee_id"], row["risk"], row["effort_days"]) for row in rows}
        assert len(scores) == len(set(assignee_ids))
        for row in rows:
            due_date = request["received_at"].date() + timedelta(
                round(row["effort_days"])
            )
            assert 0 <= row["risk"] <= 1 and row["suggested_due_date"] == due_date

        candidates.sort(key=lambda row: (row["risk"], row["effort_days"]))
        should_reassign = candidates and candidates[0]["risk"] + 0.15 < current["risk"]
        assert [row["candidate_rank"] for row in (current, *candidates)] == [
            None,
            *range(1, len(rows)),
        ]
        assert current["recommend_reassign_to"] == (
            candidates[0]["assignee_id"] if should_reassign else None
        )
        assert all(
            row["suggestion"] is row["recommend_reassign_to"] is None
            for row in candidates
        )

        response = responses[request_id]
        candidate_risks = [
            (entry["asignado_id"], entry["risk"])
            for entry in response["candidates"] or []
        ]
        assert candidate_risks == [
            (row["assignee_id"], row["risk"]) for row in candidates
        ]
        assert response["for_user"]["suggestion"] == current["suggestion"] is not None
        assert response["recommend_reassign_to"] == current["recommend_reassign_to"]
    assert not slots


def test_backlog_scores_match_request_scores(
    spark, source, awkward, extended, tmp_path
):
    tasks = query_lifecycle_table(awkward)
    user_ids = {row["user_id"] for row in read_rows(awkward, "users")}
    completed_by_project = defaultdict(Counter)
    for row in tasks:
        if row["finished_at"] and row["assigned_to"] in user_ids:
            completed_by_project[row["project_id"]][row["assigned_to"]] += 1

    candidates_by_task, requests = {}, []
    for row in (row for row in tasks if not row["finished_at"]):
        counts = completed_by_project[row["project_id"]]
        candidates_by_task[row["task_id"]] = sorted(
            counts, key=lambda user: (-counts[user], user)
        )[:5]
        fields = {
            "asignado_id": row["assignee_id"],
            "prioridad": row["priority"] or "Media",
            "puntos": 1 if row["points"] is None else row["points"],
        }
        body = {"t": fields, "candidates": candidates_by_task[row["task_id"]]}
        requests.append(make_request(row["task_id"], body))
    request_source = FolderSource(
        spark, write_tables(tmp_path, extended_requests=requests)
    )
    score_extended_requests(
        extended.path, request_source.read("extended_requests"), source, str(tmp_path)
    )
    expected = flatten_responses(read_responses(spark, str(tmp_path)), "request_id")

    actual = plan_backlog(extended.path, source, str(tmp_path / "backlog"))
    assert dict(actual.select("task_id", "candidates").collect()) == candidates_by_task
    scores_df = actual.drop("candidates")
    expected_scores_df = expected.withColumnRenamed("request_id", "task_id")
    assert_same_rows(scores_df, expected_scores_df.select(scores_df.columns))


def test_replay_risks_differ_only_for_assignees_with_history(
    spark, source, awkward, extended, tmp_path
):
    rows = collect_by_key(
        replay_predictions(extended.path, source, str(tmp_path)), "task_id"
    )
    assert rows.keys() == {row["task_id"] for row in read_rows(awkward, "tasks")}
    assert any(row["risk"] != row["risk_with_history"] for row in rows.values())
    for row in rows.values():
        assert row["low_risk"] == (row["risk"] < 0.3) and math.isfinite(
            row["effort_days"]
        )
    features_df = spark.read.parquet(
        f"{resolve_current_folder(spark, str(tmp_path))}/features"
    )
    assert_same_rows(features_df, run_duckdb_query(awkward, FEATURE_CATALOG))

    filtered_df = replay_predictions(
        extended.path, source, str(tmp_path), task_ids=[5, 2**62]
    )
    assert collect_by_key(filtered_df, "task_id") == {5: rows[5], 2**62: rows[2**62]}

    no_history_source = FolderSource(
        spark, write_tables(tmp_path, tasks=[task(1, assigned_to=404)])
    )
    [row] = collect_records(
        replay_predictions(extended.path, no_history_source, str(tmp_path))
    )
    assert row["risk"] == row["risk_with_history"]


def test_diagnose_assignees_aggregates_training_predictions(source, awkward, extended):
    predictions = collect_by_key(extended.trained.predictions, "task_id")
    predictions_by_assignee = defaultdict(list)
    for row in query_lifecycle_table(awkward, "labelled"):
        predictions_by_assignee[row["assignee_id"]].append(predictions[row["task_id"]])
    user_names = {
        row["user_id"]: row["user_name"] for row in read_rows(awkward, "users")
    }
    expected = [
        {
            "assignee_id": assignee_id,
            "user_name": user_names.get(assignee_id),
            "completed_count": len(rows),
            "late_rate": mean(row["is_late"] for row in rows),
            "mean_risk": mean(row["risk"] for row in rows),
            "risk_gap": mean(row["risk"] - row["is_late"] for row in rows),
            "missed_count": sum(row["is_late"] and row["risk"] < 0.3 for row in rows),
        }
        for assignee_id, rows in predictions_by_assignee.items()
    ]
    training_df = prepare_extended_tasks(*source.read_all(LIFECYCLE_TABLES))
    actual = diagnose_assignees(
        training_df, source.read("users"), extended.trained.model
    )
    assert_same_rows(actual, expected)


def test_imports_are_scored_on_cleaned_inputs(spark, source, awkward, extended):
    bundle = extended.trained.model
    inputs_df = spark.createDataFrame(run_duckdb_query(awkward, IMPORTED_TASK_FEATURES))
    score_columns = ("import_id", "risk", "effort_days")
    actual = score_imports(source.read("task_imports"), bundle)
    assert_same_rows(
        actual.select(*score_columns), bundle.score(inputs_df).select(*score_columns)
    )
    imports_df = spark.createDataFrame(
        [(1, 1), (2, 404)], "import_id long, assigned_to long"
    )
    known_assignee_df = score_imports(imports_df, bundle).select(
        "import_id", "known_assignee"
    )
    assert dict(known_assignee_df.collect()) == {1: True, 2: False}


def test_basic_stream_matches_batch_job(spark, awkward, basic, tmp_path):
    def job(source, path):
        return serve_basic(source, basic.path, path)

    actual = run_with_injected_failures(spark, awkward, "basic_requests", job, tmp_path)
    assert_same_rows(actual, basic.answers)
    assert_same_rows(
        read_table(spark, str(tmp_path / "stored"), QUARANTINE),
        spark.read.parquet(f"{resolve_current_folder(spark, basic.output)}/quarantine"),
    )


def test_extended_stream_matches_batch_job(spark, awkward, extended, tmp_path):
    def job(source, path):
        return serve_extended(source, extended.path, path)

    actual = run_with_injected_failures(
        spark, awkward, "extended_requests", job, tmp_path
    )
    assert_same_rows(actual, read_responses(spark, extended.output))


def test_extended_stream_reads_tracked_history(spark, source, extended, tmp_path):
    history_path = str(tmp_path / "history")
    path = str(tmp_path / "stored")
    with pytest.raises(SourceError, match="no assignee history"):
        serve_extended(source, extended.path, path, history_path=history_path)
    track_assignee_history(source, history_path)
    actual = serve_extended(source, extended.path, path, history_path=history_path)
    assert_same_rows(actual, read_responses(spark, extended.output))


def test_live_responses_use_point_in_time_history(spark, awkward, extended, tmp_path):
    folder = write_tables(
        tmp_path, tasks=read_rows(awkward, "tasks"), board_columns=BOARD_COLUMNS
    )
    transitions = read_rows(awkward, "transitions")
    requests = sorted(
        read_rows(awkward, "extended_requests"), key=lambda row: row["received_at"]
    )
    october_requests = [row for row in requests if row["received_at"].month == 10]
    batches = [
        (transitions[::2], requests[: -len(october_requests)]),
        (transitions[1::2], october_requests),
    ]

    expected = {}
    for new_transitions, new_requests in batches:
        add_file(folder, "transitions", new_transitions)
        add_file(folder, "extended_requests", new_requests)
        actual = serve_extended_live(
            FolderSource(spark, folder), extended.path, f"{folder}/stored"
        )
        completed_tasks = query_lifecycle_table(folder, "delivered")
        for request_id, request in read_valid_requests(folder, "extended").items():
            prior_tasks = [
                row
                for row in completed_tasks
                if row["assigned_to"] == request["assignee_id"] != -1
                and row["finished_at"] < request["received_at"]
            ]
            history = {
                "request_id": request_id,
                "completed_count": len(prior_tasks),
                "late_rate": mean([row["is_late"] or 0 for row in prior_tasks] or [0]),
                "avg_actual_days": mean(
                    [row["actual_days"] for row in prior_tasks] or [0]
                ),
            }
            expected.setdefault(request_id, history)

    assert len({row["completed_count"] for row in expected.values()}) > 3
    assert_same_rows(actual.select(*history), expected.values())

    requests_df = FolderSource(spark, folder).read("extended_requests").distinct()
    assignee_slots_df = build_request_slots(
        accepted(validate_extended(requests_df))
    ).filter("slot = 0")
    with_history_df = assignee_slots_df.join(
        actual.select("request_id", *HISTORY_COLUMNS), "request_id"
    )
    scores_df = score_slots(with_history_df, extended.trained.model).select(
        "request_id", "risk", "effort_days"
    )
    assert_same_rows(
        actual.select("request_id", "for_user.risk", "for_user.effort_days"), scores_df
    )


def test_slots_of_each_live_request_are_scored_in_one_partition(
    source, extended, as_on_a_cluster, tmp_path, monkeypatch
):
    request_partitions = set()

    def score_slots_spy(slots_df, bundle):
        request_partitions.update(
            slots_df.select("request_id", F.spark_partition_id()).collect()
        )
        return score_slots(slots_df, bundle)

    monkeypatch.setattr(scoring_streams, "score_slots", score_slots_spy)
    responses_df = serve_extended_live(source, extended.path, str(tmp_path))
    assert len(request_partitions) == responses_df.count()
    assert len({partition for _, partition in request_partitions}) > 1


def test_publish_bundle_scores_training_rows_lazily(source, tmp_path, monkeypatch):
    scored_count = source.spark.sparkContext.accumulator(0)
    original_score = ModelBundle.score

    @F.udf("double")
    def count_scored_row(risk):
        scored_count.add(1)
        return risk

    def score_spy(bundle, df):
        return original_score(bundle, df).withColumn(
            "risk", count_scored_row.asNondeterministic()("risk")
        )

    monkeypatch.setattr(ModelBundle, "score", score_spy)
    trained = publish_bundle(source, str(tmp_path), SMALL_FOREST, SHORT_TRAINING)
    assert scored_count.value == trained.inputs.filter("split = 'test'").count()
    assert (
        len(collect_records(trained.predictions))
        == scored_count.value
        == trained.inputs.count()
    )


def test_extended_stream_reads_transitions_incrementally(
    spark, extended, tmp_path, monkeypatch
):
    body = {"t": {"asignado_id": 1, "prioridad": "Alta", "puntos": 3}}
    folder = str(tmp_path)
    add_file(folder, "tasks", [task(task_id, assigned_to=1) for task_id in (1, 2)])
    add_file(folder, "transitions", [move(1, 12, january_datetime(2))])
    add_file(folder, "board_columns", BOARD_COLUMNS)
    for request_id in range(3):
        add_file(folder, "extended_requests", [make_request(request_id, body)])
    source = FolderSource(spark, folder, batch_bytes=1)
    path = f"{folder}/stored"
    transition_counts = []
    original_milestones = move_streams.milestones_given
    original_publish = DraftVersion.publish

    def compute_batch_effort():
        requests_df = source.read("extended_requests")
        return (
            score_extended_requests(extended.path, requests_df, source, f"{folder}/out")
            .first()
            .effort_days
        )

    def milestones_spy(transitions_df, final_columns):
        transition_counts.append(transitions_df.count())
        return original_milestones(transitions_df, final_columns)

    def add_transition_after_two_batches(draft):
        if draft.folder == f"{path}/{draft.name}" and draft.details["batch_id"] == 1:
            add_file(folder, "transitions", [move(2, 12, january_datetime(9))])
        return original_publish(draft)

    initial_effort = compute_batch_effort()
    monkeypatch.setattr(move_streams, "milestones_given", milestones_spy)
    monkeypatch.setattr(DraftVersion, "publish", add_transition_after_two_batches)
    responses = collect_records(serve_extended(source, extended.path, path))
    assert transition_counts == [1, 1]
    assert Counter(row["for_user"]["effort_days"] for row in responses) == {
        initial_effort: 2,
        compute_batch_effort(): 1,
    }


def test_text_length_affects_effort_only_when_enabled(
    spark, source, extended, tmp_path
):
    texts = enumerate(["", "palabra " * 500])
    requests = [
        make_request(n, {"t": {"prioridad": "Alta", "puntos": 3, "titulo": text}})
        for n, text in texts
    ]
    request_source = FolderSource(
        spark, write_tables(tmp_path, extended_requests=requests)
    )
    for use_text_length, expected_distinct_count in [(False, 1), (True, 2)]:
        slots_df = score_extended_requests(
            extended.path,
            request_source.read("extended_requests"),
            source,
            str(tmp_path),
            use_text_length,
        )
        assert (
            slots_df.select("effort_days").distinct().count() == expected_distinct_count
        )


def test_saved_bundle_keeps_one_hot_features_when_assignees_change(
    spark, source, awkward, extended, tmp_path
):
    shutil.copytree(awkward, tmp_path / "later")
    add_file(tmp_path / "later", "tasks", [task(777, assigned_to=-50)])
    add_file(tmp_path / "later", "transitions", [move(777, 12, january_datetime(9))])
    updated_source = FolderSource(spark, tmp_path / "later")
    output = str(tmp_path / "diagnosis")
    scores_df = diagnose_bundle(
        extended.path,
        updated_source,
        output,
        loose_rows=updated_source.read("task_imports"),
    )

    def read_output(name):
        return spark.read.parquet(f"{resolve_current_folder(spark, output)}/{name}")

    assert (
        collect_by_key(scores_df, "source", "row_id")["task", 777]["user_feature"]
        is None
    )
    assert_same_rows(
        read_output("features"), run_duckdb_query(awkward, FEATURE_CATALOG)
    )
    inputs_df = (
        read_output("inputs").filter("source = 'task' AND row_id != 777").drop("source")
    )
    columns = "task_id AS row_id, feature_name, feature_value"
    assert_same_rows(
        inputs_df,
        run_duckdb_query(
            awkward, f"SELECT {columns} FROM ({AUDIT_FEATURE_EXPLANATION})"
        ),
    )
    imports = collect_by_key(scores_df.filter("source = 'import'"), "row_id")
    risks = collect_by_key(
        score_imports(source.read("task_imports"), extended.trained.model), "import_id"
    )
    for row in run_duckdb_query(awkward, IMPORTED_TASK_FEATURES):
        actual = imports.pop(row["import_id"])
        assert actual["inputs"] == [row.get(name, 0) for name in FEATURE_NAMES]
        assert actual["risk"] == risks[row["import_id"]]["risk"]
    assert not imports and -50 in collect_by_key(
        read_output("assignees"), "assignee_id"
    )
    assert collect_by_key(
        diagnose_bundle(extended.path, updated_source, output, [5]), "row_id"
    ).keys() == {5}
