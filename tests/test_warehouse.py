"""Tests for warehouse tables and their state after loads and repairs, with reruns and failures."""

import shutil
import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from accessmart.loads.facts import LoadOptions, load_archives, load_lines
from accessmart.loads.municipalities import load_register
from accessmart.loads.repairs import (
    deduplicate_facts,
    reprocess_quarantine,
    upsert_mobile,
    withdraw_since,
)
from accessmart.loads.run import run_loads
from accessmart.plans import (
    load_effects_sql,
    mobile_market_sql,
    trial_loads,
    trial_loads_sql,
)
from accessmart.plans.broadband_market_sql import BROADBAND_TECHNOLOGY_MIX
from accessmart.rules import BROADBAND, MOBILE, MOBILE_COUNTS
from accessmart.sources.tables import open_tables
from accessmart.storage.scratch import Scratch, save
from accessmart.warehouse.audit import load_summary, single_source
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.compaction import compact, file_sizes
from accessmart.warehouse.loader import (
    InsertPolicy,
    StagedBatchCache,
    read_previously_quarantined,
    stage_batch,
)
from accessmart.warehouse.schema import (
    AUDIT_LOG,
    BROADBAND_FACTS,
    CARRIERS,
    FLAGGED_MOBILE_FACTS,
    MOBILE_FACTS,
    MUNICIPALITIES,
    SKIPPED_FILES,
    quarantine_of,
    withdrawn_facts_table,
)
from accessmart.warehouse.trial import TrialWarehouse
from accessmart.warehouse.views import VIEWS
from tests.odd_tables import CODES, RECEIVED_AT, NEW_CODE, write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    read_table_rows,
    to_sorted_tuples,
)

AUDIT_COLUMNS = ("status", "linhas_inseridas", "linhas_ignoradas", "linhas_erro")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse in a fresh namespace to simulate a new process without a metastore."""
    return Warehouse(warehouse.spark, warehouse.root.path, f"n{uuid.uuid4().hex}")


def fail_on_call(
    monkeypatch, warehouse, method_name: str, table, call: int = 1
) -> None:
    """Patch a warehouse method to raise OSError on call number `call` for `table`."""
    original = getattr(warehouse, method_name)
    calls = []

    def inject_failure(target_table, *args):
        calls.append(target_table)
        if target_table == table and calls.count(table) == call:
            raise OSError("no space left")
        return original(target_table, *args)

    monkeypatch.setattr(warehouse, method_name, inject_failure)


@pytest.fixture
def read(spark, odd_tables):
    return open_tables(spark, odd_tables)


@pytest.fixture
def empty(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "the team's warehouse"), f"n{uuid.uuid4().hex}"
    )


@pytest.fixture
def filled(empty, read) -> Warehouse:
    empty.create(read)
    for table in (MUNICIPALITIES, MOBILE_FACTS, BROADBAND_FACTS):
        empty.append(table, read(table.name))
    return empty


def test_new_warehouse_has_expected_tables_and_views(spark, odd_tables):
    shapes = {"dim_regioes": (2, 2), "dim_estados": (4, 3), "dim_operadoras": (5, 5)}
    shapes |= {
        "dim_municipios": (4, 0),
        "fato_movel": (15, 0),
        "fato_banda_larga": (16, 0),
    }
    expected = [
        (name, "table", *shape)
        for name, shape in (shapes | {"etl_log": (10, 0)}).items()
    ]
    expected += [
        (view.name, "view", num_cols, 0) for view, num_cols in zip(VIEWS, (11, 12, 10))
    ]
    assert_same_rows(trial_loads.create_warehouse(spark, odd_tables), expected)


def test_defaults_and_ids_are_populated_and_create_is_idempotent(spark, empty):
    empty.create()
    empty.append(CARRIERS, spark.createDataFrame([("Azul",)], "nome_operadora string"))
    spark.sql(
        f"INSERT INTO {empty.namespace}.dim_municipios (cod_ibge, nome_municipio, sigla_uf) "
        "VALUES (1, 'Ermo', 'AC')"
    )
    reopened = reopen_warehouse(empty)
    reopened.create()
    carriers = to_sorted_tuples(reopened.read(CARRIERS))
    assert (len(carriers), carriers[-1]) == (7, (7, "Azul", None, None, True))
    assert_same_rows(reopened.read(MUNICIPALITIES), [(1, "Ermo", "AC", False)])
    assert (
        reopened.read("dim_regioes").count(),
        reopened.read("dim_estados").count(),
    ) == (5, 27)


def test_namespace_cannot_be_reused_for_another_location(spark, empty, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "other"), empty.namespace)


def test_read_only_warehouse_rejects_writes(spark, empty, read):
    reader = Warehouse(spark, empty.root.path, empty.namespace, read_only=True)
    with pytest.raises(PermissionError):
        reader.append(CARRIERS, read(CARRIERS.name))


def test_views_return_current_rows_and_latest_month_prunes_partitions(
    filled, odd_tables
):
    share = mobile_market_sql.MOBILE_MARKET_SHARE
    penetration = mobile_market_sql.PENETRATION_4G5G
    for view, sql in zip(VIEWS, (share, BROADBAND_TECHNOLOGY_MIX, penetration)):
        assert_matches_sql(filled.view(view), odd_tables, sql)
    assert "PartitionFilters: [isnotnull(data_referencia" in get_physical_plan(
        filled.view(VIEWS[2])
    )


def test_rerun_is_audited_and_idempotent(trial, read):
    first_run = run_loads(trial, read).collect()
    targets = (MUNICIPALITIES, MOBILE_FACTS, BROADBAND_FACTS)
    tables = (*targets, *map(quarantine_of, targets), SKIPPED_FILES)
    before = [to_sorted_tuples(trial.written(table)) for table in tables]
    for table, inserted, quarantined in zip(targets, before, before[3:]):
        audit_rows = [row for row in first_run if row.tabela_destino == table.name]
        assert sum(row.linhas_inseridas for row in audit_rows) == len(inserted) > 0
        assert sum(row.linhas_erro for row in audit_rows) == len(quarantined) > 0
    assert all((row.status == "erro") == bool(row.mensagem_erro) for row in first_run)

    second_run = run_loads(trial, read).collect()
    assert [to_sorted_tuples(trial.written(table)) for table in tables] == before
    assert {row.linhas_inseridas for row in second_run} == {0}
    assert len(
        {row.id for row in first_run + second_run if row.executado_em}
    ) == 2 * len(first_run)


def test_rejects_unknown_step(trial, read):
    with pytest.raises(ValueError, match="step must be"):
        run_loads(trial, read, "fixa")


def test_skipped_members_are_logged_and_name_pruning_can_be_disabled(trial, read):
    load_archives(trial, MOBILE, read("arquivos_zip"), LoadOptions(prune_by_name=False))
    assert dict(trial.read(SKIPPED_FILES).select("membro", "status").collect()) == {
        "latin_Colunas.csv": "bad_encoding",
        "aspas_Colunas.csv": "bad_structure",
        "longa_Colunas.csv": "bad_structure",
        "total_Colunas.csv": "no_code",
        "cabecalho_Colunas.csv": "empty",
        "vazio_Colunas.csv": "empty",
        "x_Colunas.csv": "unreadable",
        "y_Colunas.csv": "empty",
    }
    unpruned_df = trial.written(MOBILE_FACTS).filter(
        "fonte_arquivo = 'a_2018_Colunas.csv'"
    )
    assert_same_rows(unpruned_df.select("data_referencia"), [(date(2023, 6, 1),)])


def test_retry_completes_partially_failed_load(trial, read, odd_tables, monkeypatch):
    lines_df = read("banda_larga_linhas")
    options = LoadOptions(insert=InsertPolicy(commits=3))
    fail_on_call(monkeypatch, trial, "append", BROADBAND_FACTS, call=2)
    with pytest.raises(OSError):
        load_lines(trial, BROADBAND, lines_df, "linhas", options)
    committed_rows = to_sorted_tuples(trial.written(BROADBAND_FACTS))
    load_lines(trial, BROADBAND, lines_df, "linhas", options)

    inserted_df = trial.written(BROADBAND_FACTS)
    facts_df = inserted_df.select(*trial_loads.BROADBAND_FACT)
    assert_matches_sql(facts_df, odd_tables, trial_loads_sql.MERGE_BROADBAND_LINES)
    assert set() < set(committed_rows) < set(to_sorted_tuples(inserted_df))
    assert (
        trial.read(BROADBAND_FACTS).groupBy("id").count().filter("count > 1").isEmpty()
    )
    quarantined = run_sql(odd_tables, load_effects_sql.BROADBAND_QUARANTINE)
    assert_same_rows(
        trial.read(quarantine_of(BROADBAND_FACTS)).select("posicao", "reasons"),
        quarantined.select(["first_posicao", "reasons"]),
    )
    audit_df = trial.read(AUDIT_LOG).orderBy("id")
    failed_run, retry_run = audit_df.select(*AUDIT_COLUMNS, "mensagem_erro").collect()
    assert failed_run == ("erro", None, None, None, "OSError: no space left")
    num_remaining = inserted_df.count() - len(committed_rows)
    num_valid = len(run_sql(odd_tables, trial_loads_sql.VALID_BROADBAND_SUMS))
    assert retry_run == (
        "parcial",
        num_remaining,
        num_valid - num_remaining,
        len(quarantined),
        None,
    )


def test_load_lines_writes_audit_log_without_rescanning(trial, read, monkeypatch):
    original_append, input_files = trial.append, {}

    def spy_append(table, df):
        input_files[table] = df.inputFiles()
        original_append(table, df)

    monkeypatch.setattr(trial, "append", spy_append)
    load_lines(trial, BROADBAND, read("banda_larga_linhas"), "linhas")
    assert input_files[BROADBAND_FACTS] and not input_files[AUDIT_LOG]


@pytest.mark.parametrize(
    ("source_ids", "only_source"),
    [
        ([0, 0, 0], 0),
        ([7, 7, 7], 7),
        ([0, 7, 0], None),
        ([0, None, 0], None),
        ([], None),
    ],
)
def test_audit_rows_from_precomputed_counts_match_full_scan(
    spark, source_ids, only_source
):
    rows = [
        (source, 0, 1, reasons)
        for source, reasons in zip(source_ids, ("", "", "range"))
    ]
    schema = "source_id bigint, member_position bigint, posicao bigint, reasons string"
    with Scratch(spark, "offer") as scratch:
        batch = stage_batch(
            scratch, MUNICIPALITIES, spark.createDataFrame(rows, schema)
        )
        written_df = batch.valid.orderBy("source_id").limit(1)
        dfs = (single_source(spark, "linhas"), batch.checked, written_df)
        assert batch.only_source == only_source
        assert_same_rows(
            load_summary(*dfs, batch.tally(written_df.count())), load_summary(*dfs)
        )


def test_append_writes_max_id_marker_and_last_id_works_without_it(empty, read):
    facts_df = read(MOBILE_FACTS.name).filter("mes = 1").drop("id")
    for df in (facts_df.filter("false"), facts_df):
        empty.append(MOBILE_FACTS, df)
    max_id = empty.read(MOBILE_FACTS).agg(F.max("id")).first()[0]
    marker = Path(
        empty.root.path.removeprefix("file:"), MOBILE_FACTS.name, "ids", str(max_id)
    )
    assert marker.exists() and empty.last_id(MOBILE_FACTS) == max_id
    marker.unlink()
    assert reopen_warehouse(empty).last_id(MOBILE_FACTS) == max_id


def test_load_and_rerun_scan_source_once(spark, odd_tables, tmp_path, monkeypatch):
    lines = read_table_rows(odd_tables, "banda_larga_linhas")
    data_dir = write_edge_case_tables(tmp_path, banda_larga_linhas=lines + lines[:400])
    scanned_files = []

    def spy_save(df, *args):
        scanned_files.extend(path.rpartition("/")[2] for path in df.inputFiles())
        return save(df, *args)

    monkeypatch.setattr("accessmart.storage.scratch.save", spy_save)
    inserted_df = trial_loads.merge_broadband_nulls_distinct(spark, data_dir)
    assert_matches_sql(
        inserted_df, data_dir, trial_loads_sql.MERGE_BROADBAND_NULLS_DISTINCT
    )
    assert scanned_files.count("banda_larga_linhas.parquet") == 1


def test_loads_with_batch_cache_match_uncached_loads(spark, read):
    table = BROADBAND_FACTS
    options = LoadOptions(insert=InsertPolicy(nulls_distinct=True))

    def load_and_snapshot(cache: StagedBatchCache | None) -> list:
        warehouse = TrialWarehouse(spark, read)
        for predicate in ("ano = 'none'", "ano = '2020'", "ano = '2020'"):
            lines_df = read("banda_larga_linhas").filter(predicate)
            load_lines(warehouse, BROADBAND, lines_df, "linhas", options, cache)
        return [
            to_sorted_tuples(
                warehouse.written(table).select(*trial_loads.BROADBAND_FACT)
            ),
            to_sorted_tuples(warehouse.read(quarantine_of(table)).drop("inserido_em")),
            warehouse.read(AUDIT_LOG).orderBy("id").select(*AUDIT_COLUMNS).collect(),
        ]

    with Scratch(spark, "offers") as scratch:
        cached_result = load_and_snapshot(StagedBatchCache(scratch))
    assert all(cached_result) and cached_result == load_and_snapshot(None)


def test_reprocessing_leaves_only_invalid_rows_in_quarantine(spark, filled, read):
    quarantine_table = quarantine_of(MOBILE_FACTS)
    load_lines(filled, MOBILE, read("movel_linhas"), "linhas")
    is_recoverable = (F.col("cod_ibge") == NEW_CODE) & (
        F.col("reasons") == "municipality"
    )
    still_invalid = to_sorted_tuples(
        filled.read(quarantine_table).filter(~is_recoverable).select("posicao")
    )
    load_register(filled, read("municipios_json"))

    assert reprocess_quarantine(filled, MOBILE_FACTS).count() > 0
    reopened = reopen_warehouse(filled)
    assert_same_rows(reopened.read(quarantine_table).select("posicao"), still_invalid)
    assert reprocess_quarantine(reopened, MOBILE_FACTS).isEmpty()
    latest_audit = (
        reopened.read(AUDIT_LOG).orderBy(F.desc("id")).select(*AUDIT_COLUMNS).first()
    )
    assert latest_audit == ("parcial", 0, 0, len(still_invalid))


def test_upsert_preserves_ids_and_is_idempotent(filled, read, odd_tables):
    original_ids = set(
        to_sorted_tuples(filled.read(MOBILE_FACTS).select("id", *MOBILE_FACTS.key))
    )
    upsert_mobile(filled, read("movel_linhas"), "linhas")
    facts_df = filled.read(MOBILE_FACTS)
    expected = run_sql(odd_tables, trial_loads_sql.RESTATE_REVISED_FACTS).drop_columns(
        "action"
    )
    assert_same_rows(
        facts_df.select(*MOBILE_FACTS.key, *MOBILE_COUNTS, "fonte_arquivo"), expected
    )
    assert original_ids < set(
        to_sorted_tuples(facts_df.select("id", *MOBILE_FACTS.key))
    )
    assert facts_df.select("id").distinct().count() == len(expected)

    reopened = reopen_warehouse(filled)
    upsert_mobile(reopened, read("movel_linhas"), "linhas")
    assert_same_rows(reopened.read(MOBILE_FACTS), facts_df)


@pytest.mark.usefixtures("no_broadcast")
def test_unchanged_facts_are_listed_without_a_shuffle(spark, settings, odd_tables):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(trial_loads.restate_revised_facts(spark, odd_tables))
    shuffled = [
        line
        for line in plan.partition("Exchange")[2].splitlines()
        if "fato_movel" in line
    ]
    assert len(shuffled) == 1 and "IsNotNull(restated)" in shuffled[0]


@pytest.mark.parametrize("delivery", ["true", "false"])
def test_trial_upsert_flags_only_changed_facts(trial, read, delivery):
    lines_df = read("movel_linhas").filter(delivery)
    table = FLAGGED_MOBILE_FACTS
    changes_df = upsert_mobile(trial, lines_df, "linhas", written_as=table)
    flagged_df = trial.written(table).filter("restated")
    assert_same_rows(flagged_df.select(*table.key), changes_df.drop("action"))


def test_upsert_handles_duplicate_and_null_keys(spark, tmp_path):
    month = date(2020, 1, 1)
    next_month = date(2020, 2, 1)
    existing_rows = [
        (1, month, CODES[0], 5),
        (1, month, CODES[0], 6),
        (2, month, CODES[1], 5),
        (2, month, CODES[1], 5),
        (3, month, None, 5),
        (4, next_month, CODES[0], None),
    ]
    null_month_row = (5, None, CODES[0], 5)
    columns = ("id", "data_referencia", "cod_ibge", "acessos_total")
    facts = [
        dict(zip(columns, row), id_operadora=2)
        for row in (*existing_rows, null_month_row)
    ]
    line = {"posicao": 1, "ano": "2020", "mes": "1", "empresa": "Vivo", "acessos": "7"}
    lines = [
        line | {"cod_ibge": code} for code in (str(CODES[0]), str(CODES[2]), None)
    ] * 2
    data_dir = write_edge_case_tables(tmp_path, fato_movel=facts, movel_linhas=lines)
    assert_same_rows(
        trial_loads.restate_revised_facts(spark, data_dir).select(
            *columns[1:], "action"
        ),
        [
            *[(month, CODES[0], 7, "updated")] * 4,
            (month, CODES[2], 7, "inserted"),
            *((*row[1:], "unchanged") for row in existing_rows[2:]),
        ],
    )


def test_upsert_rows_per_writer_stay_bounded_as_table_grows(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    month = date(2020, 1, 1)
    fact = {"ano": 2020, "mes": 1, "data_referencia": month, "id_operadora": 1}
    line = {
        "posicao": 1,
        "membro": "a",
        "ano": "2020",
        "mes": "1",
        "cod_ibge": str(CODES[0]),
    }
    lines = [line | {"recebido_em": RECEIVED_AT, "empresa": "Vivo", "acessos": "7"}]
    max_file_rows = []
    for count in (5000, 20000):
        facts = [
            fact | {"id": n, "cod_ibge": n, "inserido_em": RECEIVED_AT}
            for n in range(count)
        ]
        data_dir = write_edge_case_tables(
            tmp_path / str(count), fato_movel=facts, movel_linhas=lines
        )
        read = open_tables(spark, data_dir)
        warehouse = TrialWarehouse(spark, read)
        upsert_mobile(warehouse, read("movel_linhas"), "linhas")
        files = warehouse.month_folders(MOBILE_FACTS)[month].files()
        row_counts = [
            pq.read_metadata(file.path.removeprefix("file:")).num_rows for file in files
        ]
        assert sum(row_counts) == count + 1
        max_file_rows.append(max(row_counts))
    assert max_file_rows[1] < 2 * max_file_rows[0]


def test_interrupted_rewrite_loses_no_data(filled, read, odd_tables, monkeypatch):
    facts_df = filled.read(BROADBAND_FACTS)
    failing_df = facts_df.withColumn(
        "mes", F.expr("if(mes < 12, mes, raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        filled.replace(BROADBAND_FACTS, failing_df)
    assert_same_rows(
        reopen_warehouse(filled).read(BROADBAND_FACTS), read(BROADBAND_FACTS.name)
    )

    fail_on_call(monkeypatch, filled, "_move_months", BROADBAND_FACTS)
    with pytest.raises(OSError):
        deduplicate_facts(filled, BROADBAND_FACTS)
    recovered_df = (
        reopen_warehouse(filled)
        .read(BROADBAND_FACTS)
        .select("id", *trial_loads.BROADBAND_FACT)
    )
    assert_matches_sql(recovered_df, odd_tables, trial_loads_sql.DEDUPE_BROADBAND_FACTS)


def test_deleted_row_id_is_not_reused(empty, read):
    fact_df = read(MOBILE_FACTS.name).filter("id = 1").drop("id")
    for _ in range(2):
        empty.append(MOBILE_FACTS, fact_df)
    deleted_id = empty.last_id(MOBILE_FACTS)
    deduplicate_facts(empty, MOBILE_FACTS)
    reopened = reopen_warehouse(empty)
    reopened.append(MOBILE_FACTS, fact_df)
    retained_id, new_id = sorted(
        row.id for row in reopened.read(MOBILE_FACTS).collect()
    )
    assert retained_id < deleted_id < new_id


def test_rewritten_partitions_accept_loads_and_survive_cleanup(
    filled, read, odd_tables
):
    deduplicate_facts(filled, BROADBAND_FACTS)
    load_lines(filled, BROADBAND, read("banda_larga_linhas"), "linhas")
    deduplicate_facts(filled, BROADBAND_FACTS)
    expected_sql = f"""
        SELECT * EXCLUDE (id) FROM ({trial_loads_sql.DEDUPE_BROADBAND_FACTS})
        UNION ALL ({trial_loads_sql.MERGE_BROADBAND_LINES})
    """
    superseded_folders = filled.superseded(BROADBAND_FACTS)
    assert superseded_folders
    for folder in superseded_folders:
        shutil.rmtree(folder.path.removeprefix("file:"))
    for warehouse in (filled, reopen_warehouse(filled)):
        facts_df = warehouse.read(BROADBAND_FACTS).select(*trial_loads.BROADBAND_FACT)
        assert_matches_sql(facts_df, odd_tables, expected_sql)


def test_quarantine_read_pushes_down_source_id_filter(spark, settings, trial, read):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    load_archives(trial, BROADBAND, read("arquivos_zip"))
    quarantined_df = trial.read(quarantine_of(BROADBAND_FACTS))
    with Scratch(spark, "offer") as scratch:
        previous_df = read_previously_quarantined(
            trial, stage_batch(scratch, BROADBAND_FACTS, quarantined_df)
        )
    assert (
        "GreaterThanOrEqual(source_id,2), LessThanOrEqual(source_id,2)"
        in get_physical_plan(previous_df)
    )
    assert_same_rows(previous_df, quarantined_df)


def test_empty_input_loads_no_rows(trial, read):
    assert run_loads(trial, lambda name: read(name).filter("false")).isEmpty()
    load_lines(
        trial, BROADBAND, read("banda_larga_linhas").filter("ano = 'none'"), "linhas"
    )
    assert_same_rows(
        trial.read(AUDIT_LOG).select(*AUDIT_COLUMNS), [("sucesso", 0, 0, 0)]
    )


def test_withdrawn_rows_can_be_reloaded_with_new_ids(filled, read, monkeypatch):
    table = MOBILE_FACTS
    withdrawn_table = withdrawn_facts_table(MOBILE_FACTS)
    cutoff = RECEIVED_AT + timedelta(seconds=1)
    load_lines(filled, MOBILE, read("movel_linhas"), "linhas")
    loaded_rows = to_sorted_tuples(
        filled.read(table).filter(F.col("inserido_em") >= cutoff)
    )
    max_id = filled.last_id(table)

    fail_on_call(monkeypatch, filled, "replace", table)
    with pytest.raises(OSError):
        withdraw_since(filled, table, cutoff)
    for warehouse in (filled, reopened := reopen_warehouse(filled)):
        withdraw_since(warehouse, table, cutoff)
        assert_same_rows(warehouse.read(table), read(table.name))
        assert_same_rows(warehouse.read(withdrawn_table), loaded_rows)

    load_lines(reopened, MOBILE, read("movel_linhas"), "linhas")
    assert (
        reopened.read(table).filter(F.col("id") > max_id).count()
        == len(loaded_rows)
        > 0
    )
    insert_counts = [
        row.linhas_inseridas for row in reopened.read(AUDIT_LOG).orderBy("id").collect()
    ]
    assert insert_counts == [
        len(loaded_rows),
        None,
        -len(loaded_rows),
        0,
        len(loaded_rows),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(empty, read):
    table = BROADBAND_FACTS
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    facts_df = read(table.name).filter(F.col("data_referencia") == january)
    empty.append(table, facts_df)
    empty.append(
        table, read(table.name).filter(F.col("data_referencia") == february).limit(1)
    )
    original_rows = to_sorted_tuples(empty.read(table))
    february_folder = empty.month_folders(table)[february]

    for num_files in (3, 1):
        target_bytes = sum(file_sizes(empty, table)[january]) // num_files + 1
        assert compact(empty, table, target_bytes) == [january]
        files = list(empty.month_folders(table)[january].files())
        assert len(files) == num_files
        for file in files:
            arrow_table = pq.ParquetFile(file.path.removeprefix("file:")).read()
            keys = arrow_table.select(["cod_ibge", "id_operadora"])
            assert keys == keys.sort_by(
                [(name, "ascending") for name in keys.column_names]
            )
    assert compact(empty, table) == []
    assert empty.month_folders(table)[february] == february_folder
    assert_same_rows(reopen_warehouse(empty).read(table), original_rows)
