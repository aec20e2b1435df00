"""Test that streaming jobs match batch results after restarts and with out-of-order input."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gapsmith.catalog import JOBS
from gapsmith.scaling.settings import BATCH_BYTES
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, session_settings

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, job, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    feed = sorted(tables["people_feed"], key=lambda record: -record[0])
    early_records = feed[: len(feed) // 2]
    late_records = feed[len(feed) // 3 :]
    output_dir = tmp_path / "output"
    JOBS[job](
        spark,
        write_tables(tmp_path / "early", {**tables, "people_feed": early_records}),
        str(output_dir),
    )

    # Simulate a crash between writing the last micro-batch and committing it to the checkpoint.
    (checkpoint_dir,) = output_dir.glob("*_progress")
    commits = sorted((checkpoint_dir / "commits").glob("[0-9]"))
    assert len(commits) > 1
    for path in commits[-1].parent.glob(f"*{commits[-1].name}*"):
        path.unlink()

    # The second input directory has no respondents, so any models must come from the first run.
    late_dir = write_tables(tmp_path / "late", {"people_feed": late_records})
    assert_matches_sql(JOBS[job](spark, late_dir, str(output_dir)), job, awkward_dir)
    assert not spark.streams.active
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_feed_file_is_reprocessed_after_rows_are_appended(spark, data_root, tmp_path):
    feed = pq.read_table(f"{data_root}/sf0.001/people_feed.parquet")
    for rows in (feed[:200], feed):
        pq.write_table(rows, tmp_path / "people_feed.parquet")
        cleaned_df = JOBS["stream_clean_people"](
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_matches_sql(cleaned_df, "stream_clean_people", f"{data_root}/sf0.001")


def test_directory_source_is_streamed_in_place_in_bounded_batches(
    spark, data_root, tmp_path
):
    feed = pq.read_table(f"{data_root}/sf0.001/people_feed.parquet")
    output_dir = tmp_path / "output"
    (tmp_path / "people_feed.parquet").mkdir()
    for offsets in (range(0, 200, 100), range(200, len(feed), 100)):
        for offset in offsets:
            pq.write_table(
                feed[offset : offset + 100],
                tmp_path / "people_feed.parquet" / f"{offset}.parquet",
            )
        with session_settings(spark, {BATCH_BYTES: "1000"}):
            merged_df = JOBS["stream_merge_people"](
                spark, str(tmp_path), str(output_dir)
            )
    assert_matches_sql(merged_df, "stream_merge_people", f"{data_root}/sf0.001")
    assert len(list(output_dir.glob("people_progress/commits/[0-9]"))) == len(
        range(0, len(feed), 100)
    )
    assert not (output_dir / "arrivals").exists()
