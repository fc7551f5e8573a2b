"""Tests that streaming jobs match batch results across micro-batches, restarts and a crash."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from formloom import AWARD, Warehouse
from formloom.errors import RunStopped
from formloom.plans.wide_tables import ensure_wide_table
from formloom.session import filled_in
from formloom.sources.across import unpivot_tables
from formloom.sources.tables import read_table
from formloom.streaming import awards, ingest, models, sessions
from formloom.streaming.runner import read_feed
from tests.plain import streams as expected
from tests.plain.terms import CUTOFF
from tests.samples import make_award, make_deliveries, make_element, write_table
from tests.support import assert_same_rows


def make_shuffled_batches(rows):
    rows = random.Random(5).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch):
    """Return a runner that processes the first batch, then the remaining batches as a backlog.

    Each batch is written as a file and read as one micro-batch. The second batch fails just
    before its commit, and the job is restarted.
    """
    add_commit = Warehouse.add_commit

    def fail_before_commit(self, namespace, commit):
        if namespace == "STATE":
            raise RunStopped
        add_commit(self, namespace, commit)

    def run_job(job, *feeds):
        def process_available_files():
            streams = (
                read_feed(spark, f"{tmp_path}/feed{i}", 1) for i in range(len(feeds))
            )
            run_job.query = job(*streams, warehouse.namespace("STATE"))
            run_job.query.awaitTermination()

        for batch_id, batches in enumerate(zip(*feeds, strict=True)):
            for i, rows in enumerate(batches):
                write_table(tmp_path / f"feed{i}" / f"{batch_id}.parquet", rows)
            if batch_id == 0:
                process_available_files()
        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="RunStopped"),
        ):
            patch.setattr(Warehouse, "add_commit", fail_before_commit)
            process_available_files()
        process_available_files()
        assert warehouse.namespace("STATE").marks["batch"] == len(feeds[0]) - 1
        return warehouse.namespace("STATE")

    return run_job


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (awards.track_current_awards, "current_awards"),
        (models.track_field_catalog, "field_catalog"),
        (sessions.track_edit_sessions, "sessions"),
    ],
)
def test_handles_out_of_order_batches(feed, awkward, job, table):
    state = feed(job, make_shuffled_batches(awkward.delivery_rows()))
    assert_same_rows(state.read(table), getattr(expected, table)(awkward))


def test_sponsor_totals(spark, feed, awkward):
    def job(stream_df, namespace):
        return awards.total_by_sponsor(
            stream_df, read_table(spark, awkward.folder, "sponsors"), namespace
        )

    state = feed(job, make_shuffled_batches(awkward.delivery_rows()))
    assert_same_rows(state.read("sponsor_totals"), expected.totals_by_sponsor(awkward))


def test_matches_decisions_to_awards(feed, awkward):
    batches = (
        make_shuffled_batches(awkward.delivery_rows(product))
        for product in ("proposal", "award")
    )
    assert_same_rows(
        feed(awards.match_decisions_to_awards, *batches).read("matches"),
        expected.matches(awkward),
    )


def test_deduplicates_documents(feed, awkward):
    documents_df = feed(
        ingest.keep_distinct_documents, make_shuffled_batches(awkward.delivery_rows())
    ).read("documents")
    assert_same_rows(
        documents_df.drop("load_id", "raw"), expected.distinct_documents(awkward)
    )
    source_records = {(d.load_id, d.raw) for d in awkward.awards.documents}
    assert (
        set(map(tuple, documents_df.select("load_id", "raw").collect()))
        <= source_records
    )
    (state_operator,) = feed.query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == documents_df.count()


def test_duplicates_are_dropped_before_shuffle(feed):
    duplicates = make_deliveries(*[make_award("t", "A", 1)] * 5000)
    assert (
        feed(ingest.keep_distinct_documents, [duplicates, duplicates])
        .read("documents")
        .count()
        == 1
    )
    (state_operator,) = feed.query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 1


def test_matches_for_skewed_project_are_spread_across_tasks(feed):
    project = {"projectId": "J", "updateDate": "2024-01-01"}
    decision_rows = make_deliveries(
        make_award("t", "A", 1, proposalId="P", statusKey="funded", **project)
    )
    award_rows = make_deliveries(
        *(make_award("t", f"A{n}", 0, **project) for n in range(200))
    )
    matches_df = feed(
        awards.match_decisions_to_awards, [[], decision_rows], [award_rows, []]
    ).read("matches")
    rows_per_task = [
        row["count"]
        for row in matches_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 200 and max(rows_per_task) <= 100


def test_wide_table_batch_is_read_once(feed):
    batches = [
        make_deliveries(
            make_award("t", "A", n, make_element("x")), "{bad", first_id=2 * n
        )
        for n in (0, 1)
    ]
    feed(models.maintain_wide_tables, batches)
    assert feed.query.lastProgress.numInputRows == 2


def test_single_partition_batch_is_parsed_in_parallel(spark, raw):
    batch_df = raw(
        make_deliveries(
            *(make_award("t", f"A{n}", 1, make_element("x")) for n in range(400))
        )
    ).coalesce(1)
    with filled_in(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parsed_df = models._parse_and_materialize(batch_df, AWARD)
    partition_counts = (
        parsed_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    rows_per_task = [row["count"] for row in partition_counts]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 100


def test_new_save_reads_only_weeks_spanned_by_its_session(feed, monkeypatch):
    def make_save_events(first_id, timestamps):
        payloads = (
            make_award("t", "A", 0, updatedUser="u", updateDate=str(ts))
            for ts in timestamps
        )
        return make_deliveries(*payloads, first_id=first_id)

    def gather_spy(*args):
        saves_df, slots = original_gather(*args)
        read_counts.append(saves_df.count())
        return saves_df, slots

    read_counts = []
    original_gather = sessions._gather
    start = datetime(2024, 1, 1)
    monkeypatch.setattr(sessions, "_gather", gather_spy)
    history = make_save_events(
        1, (start - timedelta(days=40 + 9 * n) for n in range(30))
    )
    long_session = make_save_events(
        100, (start + timedelta(minutes=30 * n) for n in range(1000))
    )
    state = feed(
        sessions.track_edit_sessions, [history + long_session[:-1], long_session[-1:]]
    )
    assert read_counts[-1] == 1000
    assert sorted(row.saves for row in state.read("sessions").collect()) == [1] * 30 + [
        1000
    ]


def test_feed_health(feed, awkward):
    state = feed(
        ingest.watch_feed_health, make_shuffled_batches(awkward.delivery_rows())
    )
    assert_same_rows(state.read("feed_health"), expected.feed_health(awkward))


def test_wide_tables_handle_type_changes_and_rejected_tenants(feed, awkward, warehouse):
    early_rows = [row for row in awkward.delivery_rows() if row[2] < CUTOFF]
    late_rows = [row for row in awkward.delivery_rows() if row[2] >= CUTOFF]
    state = feed(
        models.maintain_wide_tables, [early_rows[::2], late_rows, early_rows[1::2]]
    )
    cells_df = unpivot_tables(warehouse, AWARD.wide_table, AWARD, ["award_id"])
    assert_same_rows(
        cells_df.select(
            "tenant_schema", "award_id", "column_name", "column_type", "value"
        ),
        expected.wide_cells(awkward),
    )
    assert state.read("quarantine").count() == len(awkward.awards.deliveries) - len(
        awkward.awards.documents
    )
    rejected_namespace = warehouse.namespace("ANALYTICS_TWIN_U")
    assert rejected_namespace.exists and not rejected_namespace.tables


def test_late_save_merges_two_sessions(feed):
    def make_save_event(load_id, time):
        return make_deliveries(
            make_award(
                "t", f"A{load_id}", 0, updatedUser="u", updateDate=f"2024-01-01T{time}"
            ),
            first_id=load_id,
        )

    state = feed(
        sessions.track_edit_sessions,
        [
            make_save_event(1, "10:00:00") + make_save_event(2, "11:00:00"),
            make_save_event(3, "11:30:01"),
            make_save_event(4, "10:30:00"),
        ],
    )
    assert_same_rows(
        state.read("sessions").selectExpr("string(session_end)", "saves"),
        [("2024-01-01 11:00:00", 3), ("2024-01-01 11:30:01", 1)],
    )


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    def write_feed_file(version, *elements):
        rows = make_deliveries(
            make_award("t", "A", version, *elements), first_id=version
        )
        write_table(tmp_path / "draft.parquet", rows)
        (tmp_path / "draft.parquet").rename(tmp_path / "feed" / f"{version}.parquet")

    (tmp_path / "feed").mkdir()
    stream_df = read_feed(spark, str(tmp_path / "feed"))
    query = models.maintain_wide_tables(
        stream_df, warehouse.namespace("STATE"), every="100 milliseconds"
    )
    try:
        write_feed_file(1, make_element("x", "old"))
        query.processAllAvailable()
        write_feed_file(2, make_element("x", "new"), make_element("y", 1, "number"))
        query.processAllAvailable()
    finally:
        query.stop()
    wide_df = warehouse.namespace("ANALYTICS_T").read(AWARD.wide_table)
    assert_same_rows(wide_df.select("x", "y"), [("new", 1)])


def test_new_stream_does_not_overwrite_existing_wide_tables(spark, warehouse, tmp_path):
    ensure_wide_table(warehouse.namespace("ANALYTICS_T"), AWARD)
    with pytest.raises(ValueError, match="would replace"):
        models.maintain_wide_tables(
            read_feed(spark, str(tmp_path)), warehouse.namespace("STATE")
        )


def test_committed_batch_is_not_reapplied(spark, warehouse, tmp_path, monkeypatch):
    add_commit = Warehouse.add_commit

    def fail_after_commit(*args):
        add_commit(*args)
        raise RunStopped

    def write_file_and_run(name, *payloads):
        write_table(tmp_path / "feed" / f"{name}.parquet", make_deliveries(*payloads))
        stream_df = read_feed(spark, str(tmp_path / "feed"))
        ingest.keep_distinct_documents(
            stream_df, warehouse.namespace("STATE")
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "add_commit", fail_after_commit)
        write_file_and_run("first", make_award("t", "A", 1))
    write_file_and_run("second", make_award("t", "A", 1), make_award("t", "B", 1))
    assert_same_rows(
        warehouse.namespace("STATE").read("documents").select("award_id"),
        [("A",), ("B",)],
    )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, warehouse, tmp_path
):
    write_table(
        tmp_path / "feed" / "only.parquet", make_deliveries(make_award("t", "A", 1))
    )
    state = warehouse.namespace("STATE")
    state.commit({}, {"batch": 5})
    with pytest.raises(StreamingQueryException, match="ahead of the stream"):
        awards.track_current_awards(
            read_feed(spark, str(tmp_path / "feed")), state
        ).awaitTermination()


def test_files_are_ingested_once_and_unchanged(
    spark, raw, awkward, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    rows = awkward.delivery_rows()

    def run_ingest():
        ingest.ingest(
            ingest.read_delivery_files(spark, str(landing_dir)),
            warehouse.namespace("IN"),
        ).awaitTermination()
        return warehouse.namespace("IN")

    for batch in (rows[:150], rows[100:]):
        raw(batch).write.json(str(landing_dir), mode="append")
        state = run_ingest()
    assert_same_rows(
        ingest.monthly_ingest_summary(state), expected.monthly_intake(awkward)
    )
    assert_same_rows(
        state.read("raw").select("load_id", "raw"),
        [(d.load_id, d.raw) for d in awkward.awards.documents],
    )

    # Synthetic data: two malformed lines and a valid record with a microsecond timestamp.
    malformed_lines = ["not json", '{"load_id": "x"}']
    valid_line = '{"load_id": 9000, "loaded_at": "2024-01-01T00:00:00.000001"}'
    (landing_dir / "more.json").write_text(
        "\n".join([*malformed_lines, *malformed_lines, valid_line])
    )
    quarantine_df = run_ingest().read("quarantine")
    assert_same_rows(
        quarantine_df.filter("reason = 'bad_record'").select("raw"),
        [(line,) for line in malformed_lines],
    )
    assert quarantine_df.filter("load_id = 9000").first().loaded_at == datetime(
        2024, 1, 1, microsecond=1
    )
