"""Tests for the jobs' file and catalog I/O, including reruns and crash recovery."""

import codecs
import logging
import random
import re
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyfurrow.jobs import batch, dashboard
from skyfurrow.plans import files
from skyfurrow.schema import ZONE_PROCESSED
from skyfurrow.sources import catalog, csv_files, headed_files, raw_logs
from skyfurrow.sources.folders import MissingInputError, prepare_output_path
from skyfurrow.sources.landing import LandingZone
from skyfurrow.sources.large_csv import read_large_csv
from skyfurrow.sources.tables import read_table
from tests.support import (
    Stopped,
    time_after_start,
    assert_rows,
    make_event,
    create_events_df,
    get_query_plan,
    session_settings,
    stop_after_writes,
    table,
)


def make_upload(
    upload_id: int, file_name: str, day_offset: int, *drone_ids: int
) -> dict:
    lines = [
        "header",
        *(f"1,zone_processed,{drone_id},1,800,350,72.125" for drone_id in drone_ids),
    ]
    return {
        "upload_id": upload_id,
        "file_name": file_name,
        "uploaded_at": time_after_start(day_offset * 86_400),
        "content": "\n".join(lines).encode(),
    }


def ingest(workspace, *uploads):
    ingested_df = batch.ingest_uploads(
        table(workspace.spark, "event_files", uploads), workspace
    )
    return ingested_df.select("file_name", "drone_id")


def test_read_event_csv_skips_only_the_header_of_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "h\n1,zone_claimed\n2,zone_claimed,1.5,2,3,4,NaN,S,0,1,extra\n"
    )
    (tmp_path / "b.csv").write_text("h\n3,zone_claimed,7\n")
    events_df = csv_files.read_event_csv(spark, str(tmp_path))
    assert_rows(
        events_df.select("timestamp", "drone_id", "battery"),
        [(1.0, None, None), (2.0, None, None), (3.0, 7, None)],
    )
    assert csv_files.read_event_csv(spark, str(tmp_path), header=False).count() == 5


def test_reads_windows_1251_text_without_quoting(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'h\r\n1,\\N,\\N,2,3,4,5,"Полёт №2,0,1\r\n'.encode("cp1251")
    )
    events_df = csv_files.read_event_csv(
        spark, str(tmp_path), code_page="cp1251", hive_text=True
    )
    assert_rows(events_df, [(1.0, None, None, 2, 3.0, 4.0, 5.0, '"Полёт №2', 0, 1.0)])


def test_try_read_csv_infers_schema(spark, tmp_path):
    path = tmp_path / "a.csv"
    assert csv_files.try_read_csv(spark, str(path)) is None
    path.write_text("id,mean.battery\n1,2.5\n2,NaN\n", encoding="utf-8-sig")
    df = csv_files.try_read_csv(spark, str(path))
    assert df.dtypes == [("id", "int"), ("mean.battery", "double")]
    assert_rows(df, [(1, 2.5), (2, None)])
    assert csv_files.try_read_csv(spark, str(path), max_rows=1).count() == 1


def test_every_exported_file_has_bom_and_header(spark, tmp_path):
    export_dir = tmp_path / "export"
    csv_files.export_csv(spark.range(50, numPartitions=5), str(export_dir))
    exported_df = csv_files.export_csv(spark.range(9, numPartitions=3), str(export_dir))
    assert exported_df.count() == 9
    prefixes = [part_file.read_bytes()[:6] for part_file in export_dir.glob("*.csv")]
    assert prefixes == [codecs.BOM_UTF8 + b"id\n"] * 3


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_files.export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_external_table_does_not_replace_managed_table(spark, workspace):
    managed_df = workspace.replace_table(batch.EVENTS_TABLE, spark.range(3))
    with pytest.raises(ValueError, match="managed"):
        batch.land_as_csv(create_events_df(spark, [make_event()]), workspace)
    assert managed_df.count() == 3


def test_csv_table_round_trips_special_characters(spark, workspace):
    rng = random.Random(2)
    tokens = [
        *'a,"\\#\n\r\t \0\x1a\x85\u2028\ufeff',
        "\r\n",
        '""',
        "\\N",
        "NaN",
        "\U0001f681",
    ]
    strings = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)]
    events = [
        make_event(event_type, state=state) for event_type, state in pairwise(strings)
    ]
    ingested_df = batch.land_as_csv(create_events_df(spark, events), workspace)
    assert_rows(ingested_df.select("event_type", "state"), pairwise(strings))


def test_empty_export_logs_warning(spark, tmp_path, caplog):
    csv_files.export_report(spark.range(0), str(tmp_path / "report"))
    assert "has no rows" in caplog.text
    assert (tmp_path / "report" / "report.csv").read_text("utf-8-sig") == "id\n"


def test_missing_input_error_names_the_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="event_files.parquet"):
        files.files_to_drone_report(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="nowhere"):
        catalog.load_table(spark, "nowhere")


def test_databases_can_be_created_listed_and_selected(spark, workspace):
    catalog.use_database(spark, workspace.database)
    try:
        assert spark.catalog.currentDatabase() == workspace.database
        assert workspace.database in catalog.list_databases(spark)
    finally:
        catalog.use_database(spark, "default")


def test_dropping_external_event_table_preserves_files(spark, workspace):
    events_df = create_events_df(
        spark, [make_event(zone_id=zone) for zone in range(6)]
    ).repartition(3)
    batch.land_as_csv(events_df, workspace)
    assert batch.land_as_csv(events_df, workspace).count() == 6

    table_name = workspace.table(batch.EVENTS_TABLE)
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    catalog.drop_table(spark, table_name)
    csv_dir = workspace.folder(batch.EVENTS_CSV)
    assert csv_files.register_event_csv(spark, table_name, csv_dir).count() == 6


def test_rebuild_analytics_overwrites_managed_table(spark, workspace, caplog):
    caplog.set_level(logging.INFO, "skyfurrow")
    batch.rebuild_analytics(create_events_df(spark, [make_event()] * 3), workspace)
    assert (
        batch.rebuild_analytics(
            create_events_df(spark, [make_event()] * 2), workspace
        ).count()
        == 2
    )
    assert (
        spark.catalog.getTable(workspace.table(batch.ANALYTICS_TABLE)).tableType
        == "MANAGED"
    )
    assert caplog.messages[-2:] == ["Rows in events: 2", "Rows in drone_analytics: 2"]


def test_replace_table_overwrites_orphaned_files(spark, workspace):
    spark.range(5).write.parquet(
        prepare_output_path(spark, workspace.folder("tables/left_over"))
    )
    assert spark.table(workspace.find_table("left_over")).count() == 5
    for row_count in (2, 3):
        assert (
            workspace.replace_table("left_over", spark.range(row_count)).count()
            == row_count
        )
        assert (
            spark.catalog.getTable(workspace.table("left_over")).tableType == "MANAGED"
        )


def test_failed_rebuild_preserves_existing_rows(spark, workspace):
    workspace.replace_table("kept", spark.range(3))
    with pytest.raises(Exception, match="broken input"):
        workspace.replace_table(
            "kept", spark.range(1).selectExpr("int(raise_error('broken input')) id")
        )
    assert spark.table(workspace.table("kept")).count() == 3


def test_ingests_logs_with_same_name_from_different_subdirectories(
    spark, workspace, tmp_path
):
    for drone_id in (1, 2):
        (tmp_path / "my logs" / f"field {drone_id}").mkdir(parents=True)
        (tmp_path / "my logs" / f"field {drone_id}" / "log.csv").write_text(
            f"h\n1,x,{drone_id}"
        )
    for path in ("my logs", "my logs/*/log.csv"):
        ingested_df = batch.ingest_uploads(
            raw_logs.read_upload_folder(spark, f"{tmp_path}/{path}"), workspace
        )
        assert_rows(
            ingested_df.select("file_name", "drone_id"),
            [(f"field {n}/log.csv", n) for n in (1, 2)],
        )


def test_log_readers_agree_on_malformed_numbers(spark, tmp_path):
    # The malformed numbers are synthetic test data.
    numbers = [" 800", ".5", "Infinity", "1d", "1e999", "+2.5e1"]
    (tmp_path / "a.csv").write_text(
        "\n".join(["h", *(f"{n},,{n},,{n}" for n in numbers)])
    )
    csv_df = csv_files.read_event_csv(
        spark, str(tmp_path), code_page="cp1251", hive_text=True
    )
    uploads_df = raw_logs.read_upload_folder(spark, str(tmp_path))
    assert_rows(
        raw_logs.parse_log_events(uploads_df, uploads_df).select(csv_df.columns),
        csv_df.collect(),
    )
    assert [row.x for row in csv_df.collect()] == [None] * 5 + [25.0]


def test_large_log_is_shuffled_once_and_parsed_in_parallel(spark, at_any_scale, capsys):
    uploads_df = table(
        spark,
        "event_files",
        [make_upload(1, "a", 0, 7), make_upload(2, "a", 1, *range(50_000))],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        events_df = raw_logs.parse_log_events(
            uploads_df, raw_logs.get_latest_versions(uploads_df)
        )
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput .*", get_query_plan(events_df, capsys)
        )
        partition_counts_df = (
            events_df.filter("line_no = drone_id + 2")
            .groupBy(F.spark_partition_id())
            .count()
        )
        lines_per_task = [count for _, count in partition_counts_df.collect()]
    assert (
        sum(
            bool(re.search("content|lines|_chunk#", columns))
            for columns in shuffle_inputs
        )
        == 1
    )
    assert sum(lines_per_task) == 50_000 and len(lines_per_task) >= 3


def test_quoted_newline_does_not_split_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text('drone_id,note\n1,"two\nlines"\n2,one\n')
    assert_rows(
        csv_files.try_read_csv(spark, str(tmp_path)), [(1, "two\nlines"), (2, "one")]
    )


def test_split_read_matches_whole_file_read(spark, tmp_path, caplog):
    rng = random.Random(3)
    notes = ['"a\r\n\n""b"",\n"', '"\n"', '5" nozzle', '"x\n","\ny"', '"\n,7,8\n"']
    notes += ["", "поле", '""']
    notes.append('"' + "long\n" * 200 + '"')
    for file_name, header in (
        ("a.csv", '\ufeff"x",note,state'),
        ("b.csv", "\n\ny,state,note"),
    ):
        records = [
            f"{n},{rng.choice(notes)}" + rng.choice(["\n", "\r\n", "\n\r\n"])
            for n in range(90)
        ]
        (tmp_path / file_name).write_bytes(
            "".join([header, "\r\n", *records, "90"]).encode()
        )
    (tmp_path / "photo.csv").write_bytes(b"x\n1\n\xff\xd8")

    expected_df = headed_files.parse_events_by_header(
        headed_files.read_file_folder(spark, str(tmp_path))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual_df = read_large_csv(spark, str(tmp_path))
    assert_rows(actual_df.drop("file_id"), expected_df.drop("file_id").collect())
    assert actual_df.count() == 182 and "photo.csv" in caplog.text


@pytest.mark.parametrize("name", ["missing.csv", "damaged.csv.gz"])
def test_read_large_csv_logs_and_skips_unreadable_file(spark, tmp_path, caplog, name):
    # The corrupt file is synthetic test data.
    (tmp_path / "damaged.csv.gz").write_text("not compressed")
    assert read_large_csv(spark, str(tmp_path / name)).count() == 0
    assert "missing or unreadable" in caplog.text


def test_refresh_includes_large_files_and_warns_on_empty_panels(
    spark, workspace, tmp_path, caplog
):
    files_df = table(
        spark, "dashboard_files", [{"file_id": 1, "content": "x,y,note\n1,2,windy"}]
    )
    (tmp_path / "large.csv").write_text("note,x\ncalm,3\n")
    dashboard.refresh_event_panels(
        files_df, workspace, read_large_csv(spark, f"{tmp_path}/large.csv")
    )
    empty_panels = re.findall(r"The panel (\w+) has no data", caplog.text)
    assert sorted(empty_panels) == [
        "active_drones",
        "battery_tiers",
        "event_types",
        "priority_battery",
    ]
    preview_df = spark.table(workspace.table("dashboard_preview"))
    assert_rows(preview_df.select("x", "note"), [(1.0, "windy"), (3.0, "calm")])


def test_reupload_replaces_only_its_own_rows(workspace, tmp_path):
    def list_partition_files(day: str = "*"):
        return set(tmp_path.glob(f"landing/events/uploaded_on={day}/*.parquet"))

    initial_uploads = [make_upload(1, "a", 0, 1, 2), make_upload(2, "b", 0, 3)]
    initial_uploads += [make_upload(3, "c", 1, 4), make_upload(4, "d", 2, 5)]
    ingest(workspace, *initial_uploads)
    unaffected_files = list_partition_files("2025-03-11")

    reuploads = [
        make_upload(5, "a", 3, 6),
        make_upload(6, "c", 3),
        make_upload(0, "b", 0, 9),
    ]
    expected = [("a", 6), ("b", 3), ("d", 5)]
    assert_rows(ingest(workspace, *reuploads), expected)
    assert unaffected_files and list_partition_files("2025-03-11") == unaffected_files

    files_before_rerun = list_partition_files()
    assert_rows(ingest(workspace, *initial_uploads, *reuploads), expected)
    assert list_partition_files() == files_before_rerun


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_interrupted_ingestion_recovers_on_next_run(workspace, writes):
    ingest(workspace, make_upload(1, "a", 0, 1), make_upload(2, "b", 0, 2))
    with stop_after_writes(writes), pytest.raises(Stopped):
        ingest(workspace, make_upload(3, "a", 1, 3))
    ingested_df = ingest(
        workspace, make_upload(3, "a", 1, 3), make_upload(4, "c", 1, 4)
    )
    assert_rows(ingested_df, [("a", 3), ("b", 2), ("c", 4)])


def test_partition_lost_during_publish_is_restored(workspace, tmp_path):
    def delete_partition_files_and_crash(*_, **__):
        for part_file in tmp_path.glob("landing/events/*/*.parquet"):
            part_file.unlink()
        raise Stopped

    ingest(workspace, make_upload(1, "a", 0, 1), make_upload(2, "b", 0, 2))
    with mock.patch.object(
        LandingZone, "_write_days", delete_partition_files_and_crash
    ), pytest.raises(Stopped):
        ingest(workspace, make_upload(3, "a", 0, 3))
    assert_rows(ingest(workspace), [("a", 3), ("b", 2)])


def test_drone_report_pipeline_is_idempotent(spark, workspace, tmp_path):
    uploads_df = table(spark, "event_files", [make_upload(1, "a", 0, 7, 8, 8)])
    for _ in range(2):
        batch.run_drone_report_pipeline(uploads_df, workspace)
        (report_path,) = (tmp_path / "drone_report").glob("*.csv")
        assert report_path.name == "drone_report.csv"
        assert report_path.read_bytes() == codecs.BOM_UTF8 + (
            b"drone_id,drone_efficiency,processed_zones,avg_battery_during_mission,"
            b"unique_zones_handled\n8,Effective,2,72.13,1\n7,Needs Optimization,1,72.13,1\n"
        )


def test_work_report_is_written_in_sorted_order(spark, workspace, tmp_path):
    uploads = [make_upload(n, f"log{n}", n, 30 - n, n) for n in range(4)]
    batch.run_work_report_pipeline(table(spark, "event_files", uploads), workspace)
    lines = (
        (tmp_path / "work_report" / "work_report.csv")
        .read_text("utf-8-sig")
        .splitlines()
    )
    assert [int(line.split(",")[0]) for line in lines[1:]] == [
        0,
        1,
        2,
        3,
        27,
        28,
        29,
        30,
    ]


def test_quarantine_logs_counts_and_overwrites_previous_run(spark, workspace, caplog):
    caplog.set_level(logging.INFO, "skyfurrow")
    # The malformed lines are synthetic test data.
    upload = make_upload(1, "a", 0) | {"content": b"h\n,,,,,,,,,\n\nh\n1,2\n,,x,,,,,,,"}
    for _ in range(2):
        quarantined_df = batch.quarantine_bad_lines(
            table(spark, "event_files", [upload]), workspace
        )
    assert_rows(
        quarantined_df.select("line_no", "reason", "bad_field"),
        [
            (4, "repeated_header", None),
            (5, "too_few_fields", None),
            (6, "bad_number", 3),
        ],
    )
    assert "good | 1" in caplog.text and "bad_number | 1" in caplog.text


def test_refresh_writes_all_panels_and_warns_on_unreadable_files(
    spark, awkward_dir, workspace, caplog
):
    dashboard.refresh_event_panels(
        read_table(spark, awkward_dir, "dashboard_files"), workspace
    )
    assert "Skipping 4 missing or unreadable files" in caplog.text
    assert len(spark.catalog.listTables(workspace.database)) == 7
    assert spark.table(workspace.table("dashboard_preview")).count() == 20
    assert "outliers" in spark.table(workspace.table("dashboard_battery_tiers")).columns


def test_binary_file_does_not_block_parsing_other_files(spark, tmp_path):
    (tmp_path / "good.csv").write_text("x,drone_id\n1,2\n")
    (tmp_path / "photo.csv").write_bytes(b"\xff\xd8\xff")
    files_df = headed_files.read_file_folder(spark, str(tmp_path))
    assert_rows(
        headed_files.find_unreadable_files(files_df).select("file_name"),
        [("photo.csv",)],
    )
    assert_rows(
        headed_files.parse_events_by_header(files_df).select("x", "drone_id"),
        [(1.0, 2)],
    )


def test_missing_report_returns_empty_fleet_panels(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "skyfurrow")
    panels_df = dashboard.build_report_panels(spark, str(tmp_path / "none.csv"))
    assert_rows(
        panels_df, [("kpi", "drones", 0.0, None), ("kpi", "mean_zones", None, None)]
    )
    assert "N/A" in caplog.text


def test_mean_processing_time_is_logged_even_for_empty_input(spark, workspace, caplog):
    caplog.set_level(logging.INFO, "skyfurrow")
    for events, expected in [
        ([make_event(), make_event(ZONE_PROCESSED, timestamp=4.567)], "4.57"),
        ([], "N/A"),
    ]:
        workspace.replace_table("few", create_events_df(spark, events))
        batch.report_processing_time(workspace, workspace.table("few"))
        assert caplog.messages[-1].endswith(expected)
