"""Validate jobs with no SQL equivalent against exact results, brute force and held-out rows."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest

from accessmart.plans import (
    broadband_models,
    extract_profiles,
    mobile_market,
    mobile_series,
)
from accessmart.plans.provider_names import provider_entity_resolution
from accessmart.plans.providers import approx_distinct_providers
from accessmart.plans.providers_sql import EXACT_DISTINCT_PROVIDERS
from accessmart.rules import MEDIA, MONTH
from accessmart.sources.tables import open_tables
from tests.odd_tables import CODES, write_edge_case_tables
from tests.support import assert_same_rows, run_sql, read_table_rows, to_sorted_tuples


def group_rows(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def make_repartitioned_reader(spark, data_dir: str):
    return lambda table_name: open_tables(spark, data_dir)(table_name).repartition(5)


def test_approx_distinct_providers_are_within_tolerance(spark, tables):
    estimates = {
        row[:3]: row[3]
        for row in to_sorted_tuples(approx_distinct_providers(spark, tables))
    }
    exact = {
        row[:3]: row[3]
        for row in to_sorted_tuples(run_sql(tables, EXACT_DISTINCT_PROVIDERS))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, odd_tables, tmp_path):
    rng = Random(5)
    large_group_key = {MONTH: date(2019, 1, 1), "id_operadora": 1}
    facts = read_table_rows(odd_tables, "fato_movel")
    facts += [
        large_group_key | {"acessos_total": rng.randint(-5, 10**6)}
        for _ in range(60_000)
    ]
    groups = group_rows(
        [f for f in facts if f["acessos_total"] is not None], *large_group_key
    )
    source = make_repartitioned_reader(
        spark, write_edge_case_tables(tmp_path, fato_movel=facts)
    )
    rows = mobile_market.approx_access_quantiles(spark, source).collect()
    assert {row[:2]: row.facts for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    for row in rows:
        values = sorted(fact["acessos_total"] for fact in groups[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * row.facts) for rank in ranks)
                <= 0.002 * row.facts + 1
            )


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, tables):
    sample_df = extract_profiles.sample_members_for_audit(spark, tables)
    assert_same_rows(
        extract_profiles.sample_members_for_audit(
            spark, make_repartitioned_reader(spark, tables)
        ),
        sample_df,
    )
    samples_by_member = group_rows(sample_df.toArrow().to_pylist(), "membro")
    relative_ranks = []
    for member, rows in group_rows(
        read_table_rows(tables, "banda_larga_linhas"), "membro"
    ).items():
        positions = sorted(row["posicao"] for row in rows)
        ranks = {positions.index(row["posicao"]) for row in samples_by_member[member]}
        assert len(ranks) == len(samples_by_member[member]) == min(20, len(rows))
        assert sum(row["weight"] for row in samples_by_member[member]) == pytest.approx(
            len(rows)
        )
        relative_ranks += [(rank + 0.5) / len(rows) for rank in ranks]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_growth_index_matches_full_least_squares_fit(spark, tables):
    positive_facts = [
        f
        for f in read_table_rows(tables, "fato_movel")
        if (f["acessos_total"] or 0) > 0
    ]
    expected = []
    for (carrier,), facts in group_rows(positive_facts, "id_operadora").items():
        month_counts = Counter(fact[MONTH] for fact in facts)
        factor_levels = [
            *sorted(month_counts)[1:],
            *{fact["cod_ibge"] for fact in facts},
        ]
        design_matrix = [
            [level in (f[MONTH], f["cod_ibge"]) for level in factor_levels]
            for f in facts
        ]
        log_totals = np.log([fact["acessos_total"] for fact in facts])
        effects = [0, *np.linalg.lstsq(np.array(design_matrix, float), log_totals)[0]]
        for month, effect in zip(sorted(month_counts), effects):
            expected.append(
                (carrier, month, month_counts[month], 100 * math.exp(effect))
            )
    assert_same_rows(mobile_series.like_for_like_growth_index(spark, tables), expected)


def test_growth_index_links_months_transitively_and_excludes_disconnected_months(
    spark, tmp_path
):
    connected_totals = [(1, 1, 1, 10), (1, 1, 3, 40), (1, 2, 2, 500), (1, 2, 3, 1000)]
    isolated_totals = [(1, 3, 4, 7), (2, 1, 5, 9)]
    facts = [
        {
            "id_operadora": carrier,
            "cod_ibge": code,
            MONTH: date(2020, month, 1),
            "acessos_total": n,
        }
        for carrier, code, month, n in connected_totals + isolated_totals
    ]
    data_dir = write_edge_case_tables(tmp_path, fato_movel=facts)
    index_df = mobile_series.like_for_like_growth_index(spark, data_dir)
    expected = [(1, 1, 1, 100.0), (1, 2, 1, 200.0), (1, 3, 2, 400.0), (2, 5, 1, 100.0)]
    assert_same_rows(
        index_df, [(c, date(2020, m, 1), n, value) for c, m, n, value in expected]
    )


def cost(shares: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        shares[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def assert_cost_below_dominant_medium_baseline(segments_df) -> None:
    matrix = np.array(to_sorted_tuples(segments_df))
    shares, labels = matrix[:, 1:6], matrix[:, 6]
    assert set(labels) <= set(range(8))
    assert cost(shares, labels) <= 0.85 * cost(shares, shares.argmax(axis=1))


def test_segments_beat_baseline_and_are_deterministic(spark, tables):
    segments_df = broadband_models.municipality_segments(spark, tables)
    assert_cost_below_dominant_medium_baseline(segments_df)
    rerun_df = broadband_models.municipality_segments(
        spark, make_repartitioned_reader(spark, tables)
    )
    assert_same_rows(rerun_df, segments_df)

    facts_by_month = group_rows(read_table_rows(tables, "fato_banda_larga"), MONTH)
    expected = []
    for code, facts in group_rows(
        facts_by_month[max(facts_by_month)], "cod_ibge"
    ).items():
        counts = [
            sum(max(fact[f"acessos_{m}"] or 0, 0) for fact in facts) for m in MEDIA
        ]
        expected += (
            [(*code, *(count / sum(counts) for count in counts))] if any(counts) else []
        )
    assert_same_rows(segments_df.drop("segment"), expected)


def test_segments_separate_nearly_identical_municipalities(spark, tmp_path):
    facts = [
        {
            MONTH: date(2020, 1, 1),
            "cod_ibge": n,
            "acessos_fibra": 10**6,
            "acessos_cabo": n,
        }
        for n in range(300)
    ]
    data_dir = write_edge_case_tables(tmp_path, fato_banda_larga=facts)
    assert_cost_below_dominant_medium_baseline(
        broadband_models.municipality_segments(spark, data_dir)
    )


def test_segments_are_robust_to_outliers(spark, tmp_path):
    fibre_counts = [
        *np.linspace(760_000, 810_000, 20_000, dtype=int).tolist(),
        510_000,
        10**6,
    ]
    facts = [
        {
            MONTH: date(2020, 1, 1),
            "cod_ibge": n,
            "acessos_fibra": count,
            "acessos_cabo": 10**6 - count,
        }
        for n, count in enumerate(fibre_counts)
    ]
    data_dir = write_edge_case_tables(tmp_path, fato_banda_larga=facts)
    segments_df = broadband_models.municipality_segments(spark, data_dir)
    matrix = np.array(to_sorted_tuples(segments_df))
    assert cost(matrix[:, 1:6], matrix[:, 6]) < 0.06 * cost(
        matrix[:, 1:6], np.zeros(len(matrix))
    )
    rerun_df = broadband_models.municipality_segments(
        spark, make_repartitioned_reader(spark, data_dir)
    )
    assert_same_rows(rerun_df, segments_df)


def test_empty_fact_table_yields_no_segments(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, fato_banda_larga=[])
    assert broadband_models.municipality_segments(spark, data_dir).isEmpty()


def compute_imputation_accuracy_gain(spark, data_dir: str, year: str = "2021") -> float:
    """Return the held-out accuracy gain over a baseline that uses only the speed band."""
    expected, training, held_out = [], [], {}
    for row in read_table_rows(data_dir, "banda_larga_linhas"):
        technology = (row["tecnologia"] or "").upper()
        media = [
            name
            for name, keywords in MEDIA.items()
            if any(keyword in technology for keyword in keywords)
        ]
        if row["tecnologia"] is None:
            expected.append((row["posicao"], "impute", None))
        elif len(media) == 1 and row["ano"] == year:
            expected.append((row["posicao"], "test", media[0]))
            held_out[row["posicao"]] = (row["velocidade"], media[0])
        elif len(media) == 1:
            training.append((row["velocidade"], media[0]))
    imputed_df = broadband_models.impute_missing_medium(
        spark, data_dir, held_out_year=year
    )
    assert_same_rows(imputed_df.drop("predicted"), expected)

    speed_medium_counts = Counter(training)
    medium_counts = Counter(medium for _, medium in training)
    baseline_accuracy = np.mean(
        [
            actual
            == max(
                MEDIA,
                key=lambda medium: (
                    speed_medium_counts[speed, medium],
                    medium_counts[medium],
                ),
            )
            for speed, actual in held_out.values()
        ]
    )
    predicted = dict(imputed_df.select("posicao", "predicted").collect())
    assert set(predicted.values()) <= set(MEDIA)
    accuracy = np.mean(
        [predicted[position] == actual for position, (_, actual) in held_out.items()]
    )
    return accuracy - baseline_accuracy


@pytest.mark.parametrize("year", ["2021", "2025"])
def test_imputation_beats_speed_band_baseline(spark, sample_tables, year):
    assert compute_imputation_accuracy_gain(spark, sample_tables, year) > 0.1


def test_imputation_handles_edge_case_values(spark, odd_tables):
    assert compute_imputation_accuracy_gain(spark, odd_tables) >= -0.02


def test_imputation_does_not_overfit_uninformative_company_feature(spark, tmp_path):
    rng = Random(4)
    rows = [
        {
            "posicao": position,
            "ano": rng.choice(["2020", "2021"]),
            "empresa": f"Rede {rng.randrange(2000)}",
            "tecnologia": rng.choice(["FTTH", "FTTH", "HFC", "ADSL", "Rádio"]),
        }
        for position in range(8000)
    ]
    assert (
        compute_imputation_accuracy_gain(
            spark, write_edge_case_tables(tmp_path, banda_larga_linhas=rows)
        )
        >= -0.02
    )


def test_migration_flows_allocate_losses_to_gains_ignoring_gaps_spikes_and_duplicates(
    spark, tmp_path
):
    series = {
        "xdsl": {1: 100, 2: 40, 3: 40},
        "fibra": {1: 10, 2: 100, 3: 100, 4: 110},
        "cabo": {2: 30, 3: 35, 4: 35},
        "radio": {1: 50, 2: None, 4: 50},
        "satelite": {1: 7, 2: 7000, 3: 7, 4: 7},
    }
    reports = [
        (medium, *report) for medium in series for report in series[medium].items()
    ]
    facts = [
        {
            "id": fact_id,
            "cod_ibge": CODES[0],
            "id_operadora": 1,
            "tecnologia": medium,
            MONTH: date(2020, month, 1),
            "acessos_total": count,
            f"acessos_{medium}": count,
        }
        for fact_id, (medium, month, count) in enumerate([*reports, ("xdsl", 2, 999)])
    ]
    data_dir = write_edge_case_tables(tmp_path, fato_banda_larga=facts)
    assert_same_rows(
        broadband_models.technology_migration_flows(spark, data_dir),
        [
            (date(2020, 2, 1), "AA", "xdsl", "fibra", 45.0, 1),
            (date(2020, 2, 1), "AA", "xdsl", "cabo", 15.0, 1),
            (date(2020, 4, 1), "AA", "xdsl", "fibra", 10.0, 1),
        ],
    )


def test_migration_flows_match_per_product_brute_force(spark, tables):
    facts = sorted(
        read_table_rows(tables, "fato_banda_larga"), key=lambda fact: fact["id"]
    )
    valid_facts = [
        f for f in facts if f["acessos_total"] is not None and f["acessos_total"] >= 0
    ]
    facts_by_product = group_rows(
        valid_facts, "cod_ibge", "id_operadora", "tecnologia", "velocidade_contratada"
    )
    changes = defaultdict(lambda: np.zeros(len(MEDIA)))
    for (code, *_), product_facts in facts_by_product.items():
        deduplicated = [
            month_facts[0]
            for _, month_facts in sorted(group_rows(product_facts, MONTH).items())
        ]
        counts = [
            [max(fact[f"acessos_{medium}"] or 0, 0) for medium in MEDIA]
            for fact in deduplicated
        ]
        padded = [counts[0], *counts, counts[-1]]
        previous = 0
        for index, fact in enumerate(deduplicated):
            smoothed = np.median(padded[index : index + 3], axis=0)
            changes[code, fact[MONTH]] += smoothed - previous
            previous = smoothed
        changes[
            code, (deduplicated[-1][MONTH] + timedelta(days=31)).replace(day=1)
        ] -= previous

    state_by_code = {
        row["cod_ibge"]: row["sigla_uf"]
        for row in read_table_rows(tables, "dim_municipios")
    }
    flows = defaultdict(list)
    for (code, month), deltas in changes.items():
        losses = {medium: -delta for medium, delta in zip(MEDIA, deltas) if delta < 0}
        gains = {medium: delta for medium, delta in zip(MEDIA, deltas) if delta > 0}
        total_loss = sum(losses.values())
        total_gain = sum(gains.values())
        for source, target in product(losses, gains):
            migrated = (
                min(total_loss, total_gain)
                * losses[source]
                / total_loss
                * gains[target]
                / total_gain
            )
            flows[month, state_by_code[code], source, target].append(migrated)
    expected = [
        (*flow_key, sum(migrated), len(migrated))
        for flow_key, migrated in flows.items()
    ]
    assert_same_rows(
        broadband_models.technology_migration_flows(spark, tables), expected
    )


def test_entity_resolution_recovers_ground_truth_companies(spark, tmp_path):
    # Synthetic names built from only a few syllables, so many companies differ by one letter.
    rng = Random(6)
    stems = [
        "".join(parts)
        for parts in product(["ba", "bi", "ca", "lu", "mé", "to"], repeat=4)
    ]
    rows, ground_truth = [], {}
    for stem in rng.sample(stems, 400):
        name, codes = f"{stem.title()} Net Ltda", rng.sample(range(500), 2)
        typo_index = rng.randrange(len(stem))
        spellings = [name] * 5 + [
            name.upper(),
            f" {name}\t",
            name[:typo_index] + name[typo_index + 1 :],
        ]
        ground_truth |= dict.fromkeys(spellings, name)
        rows += [
            {"empresa": text, "cod_ibge": str(code)}
            for text in spellings
            for code in codes
        ]
    data_dir = write_edge_case_tables(
        tmp_path, banda_larga_linhas=rows, movel_linhas=[], movel_colunas=[]
    )
    resolved = dict(
        provider_entity_resolution(spark, data_dir)
        .select("empresa", "entity")
        .collect()
    )
    assert (
        np.mean([resolved[spelling] == name for spelling, name in ground_truth.items()])
        >= 0.97
    )


def test_entity_resolution_merges_variants_and_typos_but_not_similarly_named_companies(
    spark, tmp_path
):
    # Synthetic company names mapped to (municipality code, row count, expected match type).
    canonical_name = "Jurema Comunicações Ltda"
    spellings = {
        canonical_name: ("1", 30, "canonical"),
        " JUREMA  COMUNICACOES\tS.A.": ("2", 2, "variant"),
        "Jurma Comunicações Ltda": ("1", 1, "typo"),
        "Jureema Comunicações": ("2.0", 1, "typo"),
        "Jruema Comunicações": ("1", 1, "typo"),
        "Jurema Comunicaçõez": ("1", 2, "typo"),
    }
    other_companies = {
        "Jurama Comunicações": ("3", 2),
        "Jarema Comunicações": ("1", 25),
        "Oi": ("1", 9),
    }
    other_companies |= {"Oia": ("1", 1), "Sem Código": (None, 1)}
    blank_names = {" ": ("1", 1), None: ("1", 1)}
    rows = [
        {"empresa": name, "cod_ibge": code}
        for name, (code, count, *_) in (
            spellings | other_companies | blank_names
        ).items()
        for _ in range(count)
    ]
    data_dir = write_edge_case_tables(
        tmp_path,
        banda_larga_linhas=rows[::3],
        movel_linhas=rows[1::3],
        movel_colunas=rows[2::3],
    )
    expected = [
        (name, canonical_name, match_type, count, 37)
        for name, (_, count, match_type) in spellings.items()
    ]
    expected += [
        (name, name, "canonical", count, count)
        for name, (_, count) in other_companies.items()
    ]
    assert_same_rows(provider_entity_resolution(spark, data_dir), expected)


def test_entity_resolution_is_stricter_for_short_names_and_allows_missing_codes(
    spark, tmp_path
):
    # Synthetic company names mapped to (municipality code, row count, expected entity).
    spellings = {
        "Zumbo": ("1", 100, "Zumbo"),
        "Zumb": ("1", 2, "Zumbo"),
        "Zumba": ("1", 20, "Zumba"),
        "Oi": ("1", 5000, "Oi"),
        "Oia": ("1", 1, "Oia"),
        "Rede Sem Lugar": (None, 4, "Rede Sem Lugar"),
        "Rede Sem Lugr": ("x", 1, "Rede Sem Lugar"),
    }
    rows = [
        {"empresa": name, "cod_ibge": code}
        for name, (code, count, _) in spellings.items()
        for _ in range(count)
    ]
    data_dir = write_edge_case_tables(
        tmp_path, banda_larga_linhas=rows, movel_linhas=[], movel_colunas=[]
    )
    assert_same_rows(
        provider_entity_resolution(spark, data_dir).select("empresa", "entity"),
        [(name, entity) for name, (*_, entity) in spellings.items()],
    )


def test_penetration_optionally_treats_null_generation_count_as_zero(spark, tmp_path):
    fact = {
        MONTH: date(2020, 1, 1),
        "cod_ibge": CODES[0],
        "acessos_total": 3,
        "acessos_4g": 1,
    }
    data_dir = write_edge_case_tables(tmp_path, fato_movel=[fact])
    for null_as_zero, expected_share in ((False, None), (True, 33.33)):
        assert (
            mobile_market.penetration_4g5g(spark, data_dir, null_as_zero)
            .first()
            .pct_4g5g
            == expected_share
        )
