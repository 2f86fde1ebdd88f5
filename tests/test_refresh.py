"""Tests for refreshing from a landing folder. All values and files are synthetic."""

import os
from pathlib import Path

import pytest

from accessmart.loads.refresh import refresh_from_folder
from accessmart.warehouse.schema import (
    AUDIT_LOG,
    MOBILE_FACTS,
    SKIPPED_FILES,
    quarantine_of,
)
from tests.support import assert_same_rows, build_zip_archive
from tests.test_warehouse import fail_on_call

NOW, YEAR = 1_700_000_000, 365 * 86_400


def write_file_with_mtime(path: Path, content: bytes, mtime: int = NOW) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (0, mtime))


def build_archive(month: int, access_count: int) -> bytes:
    """Build a ZIP archive with one valid row and one row with an unknown municipality code."""
    lines = "".join(
        f"2023;{month};{code};Claro;{access_count}\n" for code in (3550308, 77)
    )
    return build_zip_archive(
        {"a_Colunas.csv": f"ano;mes;cod_municipio_ibge;empresa;acessos\n{lines}"}
    )


def test_overwritten_old_nested_and_empty_files_are_each_loaded_once(trial, tmp_path):
    refresh_from_folder(trial, str(tmp_path))
    write_file_with_mtime(tmp_path / "movel/a.zip", build_archive(1, 10))
    refresh_from_folder(trial, str(tmp_path))
    write_file_with_mtime(tmp_path / "movel/a.zip", build_archive(2, 20), NOW - YEAR)
    write_file_with_mtime(
        tmp_path / "movel/2024/b.zip", build_archive(3, 30), NOW - 2 * YEAR
    )
    write_file_with_mtime(tmp_path / "banda_larga/c.zip", b"")
    write_file_with_mtime(
        tmp_path / "banda_larga/no members.zip", build_zip_archive({})
    )
    write_file_with_mtime(tmp_path / "municipios/d.json", b"")
    for name in ("e.zip", "tv/movel/f.zip", "movel/.unfinished.zip"):
        write_file_with_mtime(tmp_path / name, build_archive(4, 40))
    for _ in range(2):
        refresh_from_folder(trial, str(tmp_path))

    facts_df = trial.written(MOBILE_FACTS).select("mes", "acessos_total")
    assert_same_rows(facts_df, [(1, 10), (2, 20), (3, 30)])
    name = "regexp_extract(arquivo_origem, '([^/]*)#')"
    assert_same_rows(
        trial.read(AUDIT_LOG).selectExpr(name, "status", "mensagem_erro IS NOT NULL"),
        [
            *[(file, "parcial", False) for file in ("a.zip", "a.zip", "b.zip")],
            *[(file, "erro", True) for file in ("c.zip", "d.json")],
            ("no members.zip", "sucesso", False),
        ],
    )
    skipped_df = trial.read(SKIPPED_FILES).selectExpr(name, "status")
    assert_same_rows(skipped_df, [("e.zip", "no_feed"), ("f.zip", "no_feed")])


def test_interrupted_refresh_keeps_load_order_when_new_files_arrive(
    trial, tmp_path, monkeypatch
):
    write_file_with_mtime(tmp_path / "movel/b.zip", build_archive(1, 10))
    fail_on_call(monkeypatch, trial, "append", MOBILE_FACTS)
    with pytest.raises(OSError):
        refresh_from_folder(trial, str(tmp_path))
    write_file_with_mtime(tmp_path / "movel/a.zip", build_archive(1, 99), NOW - YEAR)
    refresh_from_folder(trial, str(tmp_path))
    assert_same_rows(trial.written(MOBILE_FACTS).select("acessos_total"), [(10,)])
    rejected_df = trial.read(quarantine_of(MOBILE_FACTS))
    assert_same_rows(rejected_df.select("acessos_total"), [(10,), (99,)])
