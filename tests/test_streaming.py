"""Tests that streaming results match batch results across restarts and replayed micro-batches."""

import os
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from accessmart.plans import load_effects_sql, trial_loads_sql
from accessmart.plans.trial_loads import BROADBAND_FACT, MOBILE_FACT
from accessmart.rules import FEEDS, MOBILE
from accessmart.sources.tables import SCHEMAS, stream_table
from accessmart.storage.folders import Folder
from accessmart.streaming import monitors, monitors_sql
from accessmart.streaming.loads import insert_from_lines, refresh_from_archives
from accessmart.warehouse.schema import AUDIT_LOG, FACTS, MOBILE_FACTS, quarantine_of
from tests import brute_force
from tests.odd_tables import CODES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_rows,
)

SMALL_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.maxPartitionBytes": "48k",
    # The state store reader uses the provider configured on the session.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def write_input_batch(
    folder: Path, table: str, batch_id: int, rows: list[dict]
) -> None:
    """Write a batch backdated one year per batch ID, simulating a copy that preserves mtimes."""
    path = folder / f"{table}.parquet" / f"{batch_id}.parquet"
    write_rows(path, SCHEMAS[table], rows)
    os.utime(path, (0, 1_700_000_000 - batch_id * 365 * 86_400))


def delete_last_commit(state_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch's writes."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (monitors.stream_market_share, ["fato_movel"]),
        (monitors.stream_delivery_quality, ["banda_larga_linhas"]),
        (monitors.stream_revision_tracker, ["banda_larga_linhas"]),
        (monitors.stream_feed_readiness, ["movel_linhas", "banda_larga_linhas"]),
    ],
)
def test_monitor_matches_sql_after_every_restart(
    spark, odd_tables, tmp_path, job, streamed
):
    folder = tmp_path / "tables"
    state_dir = tmp_path / "state"
    for table in ("dim_regioes", "dim_estados", "dim_municipios", "dim_operadoras"):
        write_input_batch(folder, table, 0, read_table_rows(odd_tables, table))
    sql = getattr(monitors_sql, job.__name__.upper())
    for batch_id in range(3):
        for table in streamed:
            rows = read_table_rows(odd_tables, table)
            Random(table).shuffle(rows)
            write_input_batch(folder, table, batch_id, rows[batch_id::3])
        assert_matches_sql(job(spark, str(folder), str(state_dir)), str(folder), sql)
        if batch_id == 1:
            delete_last_commit(state_dir)
    assert_matches_sql(job(spark, str(folder), str(state_dir)), str(folder), sql)


@pytest.mark.parametrize(
    "job", [monitors.stream_revision_tracker, monitors.stream_feed_readiness]
)
def test_log_file_count_stays_bounded_across_batches(
    spark, settings, odd_tables, tmp_path, job
):
    settings({"spark.sql.shuffle.partitions": "1"})
    folder = tmp_path / "tables"
    state_dir = tmp_path / "state"
    for batch_ids in (range(4), range(4, 8)):
        for batch_id in batch_ids:
            for table in ("movel_linhas", "banda_larga_linhas"):
                write_input_batch(
                    folder,
                    table,
                    batch_id,
                    read_table_rows(odd_tables, table)[batch_id::8],
                )
        result_df = job(spark, str(folder), str(state_dir), batch_bytes=1)
        assert_matches_sql(
            result_df, str(folder), getattr(monitors_sql, job.__name__.upper())
        )
    assert len(list(state_dir.glob("checkpoint/commits/[0-9]*"))) == 8
    assert len(result_df.inputFiles()) <= 4


def resent_lines(batch_id: int, count: int) -> list[dict]:
    """Generate synthetic feed lines in which each municipality's access count is reported twice."""
    rng = Random(batch_id)
    return [
        {
            "posicao": batch_id * 10**6 + line_index,
            "membro": f"{batch_id}.csv",
            "recebido_em": datetime(2024, 1, 1 + batch_id, tzinfo=UTC),
            "ano": "2023",
            "mes": "1",
            "cod_ibge": str(line_index // 2),
            "acessos": str(rng.getrandbits(30)),
        }
        for line_index in range(count)
    ]


def count_groups_per_partition(spark, state_dir: Path) -> list[int]:
    state_df = spark.read.format("statestore").load(str(state_dir / "checkpoint"))
    return [row["count"] for row in state_df.groupBy("partition_id").count().collect()]


@pytest.mark.parametrize(
    "job", [monitors.stream_revision_tracker, monitors.stream_feed_readiness]
)
def test_groups_per_state_partition_stay_bounded_for_larger_input(
    spark, settings, tmp_path, job
):
    settings(SMALL_PARTITION_CONF)
    max_group_counts = []
    for count in (2000, 8000):
        folder = tmp_path / f"tables{count}"
        state_dir = tmp_path / f"state{count}"
        for table in ("movel_linhas", "banda_larga_linhas"):
            write_input_batch(folder, table, 0, resent_lines(0, count))
        result_df = job(spark, str(folder), str(state_dir))
        assert_matches_sql(
            result_df, str(folder), getattr(monitors_sql, job.__name__.upper())
        )
        max_group_counts.append(max(count_groups_per_partition(spark, state_dir)))
    assert max_group_counts[1] < 2 * max_group_counts[0]
    assert {
        name: spark.conf.get(name) for name in SMALL_PARTITION_CONF
    } == SMALL_PARTITION_CONF


def test_stream_started_on_small_input_splits_backlog_into_batches(
    spark, settings, tmp_path
):
    settings(SMALL_PARTITION_CONF)
    folder = tmp_path / "tables"
    state_dir = tmp_path / "state"
    for batch_ids, count in (([0], 10), ([1, 2, 3], 2000)):
        for batch_id in batch_ids:
            write_input_batch(
                folder, "banda_larga_linhas", batch_id, resent_lines(batch_id, count)
            )
        result_df = monitors.stream_revision_tracker(spark, str(folder), str(state_dir))
    assert_matches_sql(result_df, str(folder), monitors_sql.STREAM_REVISION_TRACKER)
    assert len(list(state_dir.glob("checkpoint/commits/[0-9]*"))) == 4


def test_state_with_more_partitions_than_cores_survives_restarts(
    spark, settings, tmp_path
):
    settings(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 1)}
    )
    folder = tmp_path / "tables"
    state_dir = tmp_path / "state"
    for batch_id in range(2):
        write_input_batch(
            folder, "banda_larga_linhas", batch_id, resent_lines(batch_id, 100)
        )
        result_df = monitors.stream_revision_tracker(spark, str(folder), str(state_dir))
        assert_matches_sql(result_df, str(folder), monitors_sql.STREAM_REVISION_TRACKER)
        delete_last_commit(state_dir)


def test_monitor_returns_no_rows_for_empty_folder(spark, odd_tables, tmp_path):
    write_input_batch(
        tmp_path, "dim_municipios", 0, read_table_rows(odd_tables, "dim_municipios")
    )
    (tmp_path / "banda_larga_linhas.parquet").mkdir()
    for job in (monitors.stream_delivery_quality, monitors.stream_revision_tracker):
        assert job(spark, str(tmp_path)).isEmpty()


def test_streamed_lines_match_single_batch_merge(spark, trial, odd_tables, tmp_path):
    lines = sorted(
        read_table_rows(odd_tables, "movel_linhas"), key=lambda line: line["posicao"]
    )
    state_dir = tmp_path / "state"
    for batch_id, batch_rows in enumerate((lines[:300], lines[300:])):
        write_input_batch(tmp_path, "movel_linhas", batch_id, batch_rows)
        stream_df = stream_table(spark, str(tmp_path), "movel_linhas")
        insert_from_lines(
            trial, MOBILE, stream_df, "linhas", Folder(spark, str(state_dir))
        )
        delete_last_commit(state_dir)

    inserted_df = trial.written(MOBILE_FACTS).select(*MOBILE_FACT)
    assert_matches_sql(inserted_df, odd_tables, trial_loads_sql.MERGE_MOBILE_LINES)
    assert_same_rows(
        trial.read(quarantine_of(MOBILE_FACTS)).select("posicao", "reasons"),
        run_sql(odd_tables, load_effects_sql.MOBILE_QUARANTINE).select(
            ["posicao", "reasons"]
        ),
    )


def test_streamed_archives_match_batch_loads(spark, trial, odd_tables, tmp_path):
    archives = read_table_rows(odd_tables, "arquivos_zip")
    state_dir = tmp_path / "state"
    for batch_id, batch_rows in enumerate((archives[:1], archives * 2)):
        write_input_batch(tmp_path, "arquivos_zip", batch_id, batch_rows)
        stream_df = stream_table(spark, str(tmp_path), "arquivos_zip")
        refresh_from_archives(trial, stream_df, Folder(spark, str(state_dir)))
        delete_last_commit(state_dir)

    expected_audit = []
    for feed, table, columns in zip(FEEDS, FACTS, (MOBILE_FACT, BROADBAND_FACT)):
        existing_rows = read_table_rows(odd_tables, table.name)
        expected_facts, audit_rows = brute_force.load(
            odd_tables, feed, set(CODES), existing_rows
        )
        assert_same_rows(trial.written(table).select(*columns), expected_facts)
        expected_audit += [(name, *counts) for name, _, *counts in audit_rows]
    audit_df = trial.read(AUDIT_LOG).select(
        "tabela_destino",
        "status",
        "linhas_inseridas",
        "linhas_ignoradas",
        "linhas_erro",
    )
    assert_same_rows(audit_df, expected_audit)
