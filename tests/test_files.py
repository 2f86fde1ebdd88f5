"""Tests for reading archives and CSV files, checked against a cell-by-cell reference parser."""

import re
import tracemalloc
from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from accessmart.plans import files
from accessmart.rules import BROADBAND, MOBILE, YearWindow
from accessmart.sources import csv_files, unpack
from accessmart.sources.archives import build_manifest
from accessmart.storage.scratch import stage
from tests import brute_force
from tests.odd_tables import RECEIVED_AT, write_edge_case_tables
from tests.support import assert_same_rows, read_table_rows, build_zip_archive


def _parse_csv_cells(folder: str) -> list[tuple]:
    return [
        (row["servico"], row["id_csv"], record_number, column_position, name, cell)
        for row in read_table_rows(folder, "arquivos_csv")
        for file in [brute_force.parse(row["conteudo"])]
        for record_number, record in enumerate(file.records, 1)
        for column_position, (name, cell) in enumerate(zip(file.header, record), 1)
    ]


def _build_extract_rows(contents: list[bytes]) -> list[dict]:
    base_row = {"servico": "movel", "nome": "a.csv", "recebido_em": RECEIVED_AT}
    return [
        base_row | {"id_csv": n, "conteudo": content}
        for n, content in enumerate(contents)
    ]


def test_archive_member_manifest(spark, tables):
    expected = [
        (archive["id_arquivo"], position, archive["servico"], name, size, verdict)
        for archive in read_table_rows(tables, "arquivos_zip")
        for position, name, size, verdict, _ in brute_force.members(archive) or []
    ]
    assert_same_rows(files.archive_member_manifest(spark, tables), expected)


@pytest.mark.parametrize(
    ("window", "pruned"),
    [
        (YearWindow(2020, 2020), {"2018.csv", "2019-2021.csv"}),
        (YearWindow(2019, 2019), {"2018.csv"}),
        (None, set()),
    ],
)
def test_members_are_pruned_by_year_window(spark, window, pruned):
    names = ["2004.csv", "2018.csv", "2019-2021.csv", "2030.csv", "todos.csv"]
    archives_df = spark.createDataFrame(
        [("banda_larga", build_zip_archive(dict.fromkeys(names, "")))],
        "servico string, conteudo binary",
    )
    members = build_manifest(archives_df, window).collect()
    assert {row.membro for row in members if row.verdict != "read"} == pruned


def test_staging_contains_exactly_the_records_of_valid_members(spark, tables, tmp_path):
    summary, records = [], []
    archives = read_table_rows(tables, "arquivos_zip")
    for archive in archives:
        for position, name, file in brute_force.parse_selected_members(archive):
            key = (archive["id_arquivo"], position)
            non_null = [
                cell for record in file.records for cell in record if cell is not None
            ]
            status = file.status if file.status in ("ok", "empty") else "corrupt"
            sizes = (len(file.records), len(non_null), len("".join(non_null)))
            summary.append((*key, name, status, *sizes))
            records += [(*key, number) for number in range(1, len(file.records) + 1)]

    assert_same_rows(files.zip_csv_scan(spark, tables, str(tmp_path)), summary)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "records")).drop("cells"), records
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "members")).filter(
        "member_position IS NULL"
    )
    assert_same_rows(
        unreadable_df.select("id_arquivo"),
        [
            (archive["id_arquivo"],)
            for archive in archives
            if brute_force.members(archive) is None
        ],
    )


def test_skipped_members_are_reported(spark, tables):
    expected = []
    for archive in read_table_rows(tables, "arquivos_zip"):
        archive_id = archive["id_arquivo"]
        service = archive["servico"]
        source = archive["origem"]
        if brute_force.members(archive) is None:
            expected.append((archive_id, None, service, source, None, "unreadable"))
        for position, name, file in brute_force.parse_selected_members(archive):
            status = brute_force.status_in_feed(file, brute_force.get_feed(service))
            if status != "ok":
                expected.append((archive_id, position, service, source, name, status))
    assert_same_rows(files.corrupt_member_skip(spark, tables), expected)


def test_csv_scan_matches_reference_parser(spark, tables):
    assert_same_rows(
        files.csv_scan(spark, tables), [cell[1:] for cell in _parse_csv_cells(tables)]
    )


@pytest.mark.parametrize("block_characters", [1, 5, 1000])
def test_parses_random_text_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_characters
):
    monkeypatch.setattr(unpack, "_BLOCK_CHARACTERS", block_characters)
    monkeypatch.setattr(unpack, "_UNJUDGED_CHARACTERS", 8)
    # Synthetic fuzz input, built from tokens that are significant to the parser.
    rng = Random(3)
    tokens = ["a", "é", "NA", " ", "\t", ";", '"', '""', "\n", "\r\n"]
    samples = ["A;B;C\n" + "".join(rng.choices(tokens, k=10)) for _ in range(3000)]
    folder = write_edge_case_tables(
        tmp_path, arquivos_csv=_build_extract_rows([text.encode() for text in samples])
    )
    assert_same_rows(
        files.csv_scan(spark, folder), [cell[1:] for cell in _parse_csv_cells(folder)]
    )
    report_df = csv_files.file_report(
        spark.read.parquet(f"{folder}/arquivos_csv.parquet")
    )
    parsed = enumerate(brute_force.parse(text.encode()) for text in samples)
    expected = [(file_id, file.status, len(file.records)) for file_id, file in parsed]
    assert_same_rows(report_df.select("id_csv", "status", "records"), expected)


def test_huge_record_is_validated_with_bounded_memory():
    unclosed = b'n;m\n1;2\n3;"' + b"x" * (2**27 + 1)
    closed = unclosed + b'"\n5;6'
    too_wide = unclosed + b'";7'
    tracemalloc.start()
    results = [
        next(unpack._inspect_file(file, None, None))
        for file in (closed, too_wide, unclosed)
    ]
    *_, last_row = unpack._iter_blocks(unclosed, None, None)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert results == [
        ("ok", "n;m", 3),
        ("bad_structure", None, 0),
        ("bad_structure", None, 0),
    ]
    assert last_row[0] == "bad_structure"
    assert peak_bytes < 2**26


def test_unknown_service_file_requires_broadband_code_column(spark, tmp_path):
    contents = [b"codigo_municipio_ibge\n1", b"codigo_ibge_municipio\n1"]
    extracts = [row | {"servico": "tv"} for row in _build_extract_rows(contents)]
    report_df = files.skipped_file_report(
        spark, write_edge_case_tables(tmp_path, arquivos_csv=extracts)
    )
    assert_same_rows(report_df.select("id_csv", "status"), [(0, "ok"), (1, "no_code")])


def test_long_quoted_cell_is_not_truncated(spark, tmp_path):
    cell = 'a;"\n' * 200_000
    content = 'n;m\n"' + cell.replace('"', '""') + '";1'
    folder = write_edge_case_tables(
        tmp_path, arquivos_csv=_build_extract_rows([content.encode()])
    )
    assert_same_rows(files.csv_scan(spark, folder).select("cell"), [(cell,), ("1",)])


@pytest.mark.parametrize(
    ("job", "feed"),
    [(files.read_mobile_files, MOBILE), (files.read_broadband_files, BROADBAND)],
)
def test_reads_feed_lines_and_writes_status_report(spark, tables, tmp_path, job, feed):
    lines, statuses = [], []
    for row in read_table_rows(tables, "arquivos_csv"):
        if row["servico"] == feed.name:
            file = brute_force.parse(row["conteudo"])
            statuses.append((row["id_csv"], brute_force.status_in_feed(file, feed)))
            for record_number, line in brute_force.lines(file, feed):
                lines.append((row["id_csv"], record_number, *line.values()))
    report_path = str(tmp_path / "report")
    assert_same_rows(job(spark, tables, report_path), lines)
    assert_same_rows(
        spark.read.parquet(report_path).select("id_csv", "status"), statuses
    )


def test_skipped_file_report(spark, tables):
    expected, seen = [], {}
    for row in sorted(
        read_table_rows(tables, "arquivos_csv"), key=lambda row: row["id_csv"]
    ):
        feed = brute_force.get_feed(row["servico"])
        status = brute_force.status_in_feed(brute_force.parse(row["conteudo"]), feed)
        status = status if row["nome"].lower().endswith(".csv") else "not_csv"
        dedup_key = (feed.name, row["conteudo"])
        expected.append((row["id_csv"], row["nome"], status, seen.get(dedup_key)))
        seen.setdefault(dedup_key, row["id_csv"])
    assert_same_rows(files.skipped_file_report(spark, tables), expected)


def test_header_drift_report(spark, tables):
    cells_by_column = defaultdict(list)
    for service, file_id, _, _, name, cell in _parse_csv_cells(tables):
        cells_by_column[service, re.sub(r"^\d{4}-\d\d$", "yyyy-mm", name)].append(
            (file_id, cell)
        )
    expected = []
    for key, entries in cells_by_column.items():
        ids, cells = zip(*entries)
        expected.append(
            (*key, len(set(ids)), min(ids), max(ids), len(cells), cells.count(None))
        )
    assert_same_rows(files.header_drift_report(spark, tables), expected)


def test_large_file_spans_partitions_and_late_parse_error_rejects_whole_file(
    spark, tmp_path
):
    count = csv_files.RECORDS_PER_TASK + 1
    valid_csv = ("n;m\n" + "".join(f"{n};x\n" for n in range(1, count + 1))).encode()
    folder = write_edge_case_tables(
        tmp_path, arquivos_csv=_build_extract_rows([valid_csv, valid_csv + b"1;2;3\n"])
    )
    extracts_df = spark.read.parquet(f"{folder}/arquivos_csv.parquet")
    blocks_df = csv_files.scan_files(
        extracts_df, ["id_csv"], lambda df: stage(df, "blocks")
    ).blocks
    records_df = csv_files.explode_records(blocks_df).withColumn(
        "task", F.spark_partition_id()
    )
    correctly_numbered = F.count_if(
        F.col("cells")[0].cast("bigint") == F.col("record_number")
    )
    ((file_id, correct_count, task_count),) = (
        records_df.groupBy("id_csv")
        .agg(correctly_numbered, F.count_distinct("task"))
        .collect()
    )
    assert (file_id, correct_count) == (0, count)
    assert task_count > 1


@pytest.mark.parametrize(
    "uri", ["file:/no/such/folder/a.zip", "nosuchscheme://host/a.zip"]
)
def test_unreachable_storage_fails_job_instead_of_marking_archive_unreadable(
    spark, uri
):
    archives_df = spark.createDataFrame(
        [("movel", uri)], "servico string, caminho string"
    )
    with pytest.raises(PythonException, match="a.zip"):
        build_manifest(archives_df).collect()
