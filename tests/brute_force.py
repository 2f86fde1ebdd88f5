"""Record-at-a-time reference implementation of file parsing and loading to verify the Spark jobs."""

import io
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from zipfile import BadZipFile, ZipFile

from accessmart import rules
from tests.support import read_table_rows

_CELL = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^;\r\n]*)(;|\r\n|\r|\n|\Z)')

# The rules are deliberately duplicated here so that tests catch errors in the library's lists.
MISSING = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}
HEADERS = {
    "movel": {
        "ano": ["ano"],
        "mes": ["mês", "mes"],
        "cod_ibge": [
            "código_ibge_município",
            "codigo_ibge_municipio",
            "cod_municipio_ibge",
        ],
        "empresa": ["empresa"],
        "tecnologia_geracao": ["tecnologia_geração", "tecnologia_geracao"],
        "modalidade_de_cobranca": ["modalidade_de_cobrança", "modalidade_de_cobranca"],
        "acessos": ["acessos"],
    },
    "banda_larga": {
        "ano": ["ano"],
        "mes": ["mes"],
        "cod_ibge": ["cod_municipio_ibge", "codigo_municipio_ibge"],
        "empresa": ["empresa", "prestadora"],
        "tecnologia": ["tecnologia", "meio_acesso"],
        "velocidade": ["velocidade", "faixa_velocidade"],
        "acessos": ["acessos", "quantidade"],
    },
}
CARRIERS = {
    "CLARO": "Claro",
    "TELEF[OÔ]NICA|VIVO": "Vivo",
    "TIM": "TIM",
    "OI": "Oi",
    "SKY": "SKY",
}
BILLING = ["PR[ÉE]", "P[ÓO]S"]
GENERATIONS = ["2G", "3G", "4G", "5G"]
MEDIA = ["FIBRA|FTT", "CABO|HFC", "DSL", "R[ÁA]DIO|WI-FI|WIMAX", "SAT[ÉE]L"]


@dataclass
class ParsedCsv:
    status: str
    header: list[str] = field(default_factory=list)
    records: list[list[str | None]] = field(default_factory=list)


def parse(content: bytes | None) -> ParsedCsv:
    if content is None:
        return ParsedCsv("unreadable")
    try:
        text = content.decode().removeprefix("\N{BYTE ORDER MARK}")
    except UnicodeDecodeError:
        return ParsedCsv("bad_encoding")
    rows, row, row_start, offset = [], [], 0, 0
    while offset < len(text) or row:
        if not (cell := _CELL.match(text, offset)):
            return ParsedCsv("bad_structure")
        row.append((cell[1] or "").replace('""', '"') + cell[2])
        offset = cell.end()
        if cell[3] != ";":
            if text[row_start:offset].strip(" \t\r\n"):
                rows.append(row)
            row, row_start = [], offset
    if any(len(row) > len(rows[0]) for row in rows):
        return ParsedCsv("bad_structure")
    if len(rows) < 2:
        return ParsedCsv("empty")
    header = [name.strip().lower().replace(" ", "_") for name in rows[0]]
    padded = (row + [""] * (len(header) - len(row)) for row in rows[1:])
    records = [[None if cell in MISSING else cell for cell in row] for row in padded]
    return ParsedCsv("ok", header, records)


def get_feed(name: str) -> rules.Feed:
    return next(feed for feed in rules.FEEDS if feed.name == name)


def status_in_feed(parsed: ParsedCsv, feed: rules.Feed) -> str:
    has_code = set(parsed.header) & set(HEADERS[feed.name]["cod_ibge"])
    return "no_code" if parsed.status == "ok" and not has_code else parsed.status


def members(archive: dict) -> list[tuple[int, str, int, str, bytes | None]] | None:
    """Return (position, name, size, status, content) per member, or None if the ZIP is unreadable."""
    try:
        zip_file = ZipFile(io.BytesIO(archive["conteudo"] or b""))
    except BadZipFile:
        return None
    entries = []
    for position, member in enumerate(zip_file.infolist(), 1):
        name = member.filename
        years = [year for year in range(2005, 2026) if str(year) in name]
        if not name.lower().endswith(".csv"):
            status = "not_csv"
        elif archive["servico"] == "movel" and "_colunas" not in name.lower():
            status = "no_marker"
        else:
            status = "old_year" if years and max(years) < 2020 else "read"
        try:
            content = zip_file.read(member)
        except BadZipFile:
            content = None
        entries.append((position, name, member.file_size, status, content))
    return entries


def parse_selected_members(archive: dict) -> Iterator[tuple[int, str, ParsedCsv]]:
    for position, name, _, status, content in members(archive) or []:
        if status == "read":
            yield position, name, parse(content)


def lines(parsed: ParsedCsv, feed: rules.Feed) -> Iterator[tuple[int, dict]]:
    if status_in_feed(parsed, feed) != "ok":
        return
    for record_number, record in enumerate(parsed.records, 1):
        cells = dict(reversed(list(zip(parsed.header, record))))
        line = dict.fromkeys(HEADERS[feed.name]) | {"ano": "2020", "mes": "1"}
        for column, aliases in HEADERS[feed.name].items():
            line[column] = next(
                (cells[name] for name in aliases if name in cells), line[column]
            )
        months = [
            name
            for name in cells
            if feed.may_be_wide and re.fullmatch(r"\d{4}-\d\d", name)
        ]
        for month in months:
            yield record_number, line | {
                "ano": month[:4],
                "mes": month[5:],
                "acessos": cells[month],
            }
        if not months:
            yield record_number, line


def number(cell: str | None) -> Decimal | None:
    if cell is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.A
    ):
        return None
    return Decimal(cell) if Decimal(cell).copy_abs() < 10**15 else None


def _split(
    count: int, label: str | None, patterns: list[str], other: int | None
) -> list:
    upper = (label or "").upper()
    return [count if re.search(pattern, upper) else other for pattern in patterns]


def _candidate_rows(
    parsed: ParsedCsv, feed: rules.Feed, carrier_ids: dict
) -> Iterator[tuple[tuple, list]]:
    """Yield (key, counts) for each candidate fact row in a parsed file."""
    totals: dict[tuple, list] = {}
    for _, line in lines(parsed, feed):
        year, month, code = (number(line[name]) for name in ("ano", "mes", "cod_ibge"))
        if feed == rules.MOBILE:
            year = 2020 if year is None else int(year)
        if (
            None in (year, month, code)
            or month % 1
            or code % 1
            or not 2020 <= year <= 2025
        ):
            continue
        company = (line["empresa"] or "").upper()
        name = next(
            (
                carrier
                for pattern, carrier in CARRIERS.items()
                if re.search(pattern, company)
            ),
            "Outras",
        )
        if name not in carrier_ids:
            continue
        key = (int(year), int(month), carrier_ids[name], int(code))
        count = int(number(line["acessos"]) or 0)
        if feed == rules.MOBILE:
            billing = _split(count, line["modalidade_de_cobranca"], BILLING, None)
            generations = _split(count, line["tecnologia_geracao"], GENERATIONS, None)
            yield key, [count, *billing, *generations]
            continue
        label = line["tecnologia"]
        key += (label and label.strip().title(), line["velocidade"])
        media = _split(count, label, MEDIA, 0)
        totals[key] = [a + b for a, b in zip(totals.get(key, [0] * 6), [count, *media])]
    has_technology = set(parsed.header) & set(HEADERS["banda_larga"]["tecnologia"])
    for key, counts in totals.items():
        yield key, counts if has_technology else [counts[0], *[None] * 5]


def load(
    data_dir: str,
    feed: rules.Feed,
    valid_codes: set[int],
    existing_facts: list[dict],
    unpacked: bool = False,
) -> tuple[list[tuple], list[tuple]]:
    """Return the fact rows the feed's files add to `existing_facts` and one audit row per source."""
    carrier_rows = read_table_rows(data_dir, "dim_operadoras")
    carrier_ids = {row["nome_operadora"]: row["id_operadora"] for row in carrier_rows}
    label_columns = (
        () if feed == rules.MOBILE else ("tecnologia", "velocidade_contratada")
    )
    key_columns = ("ano", "mes", "id_operadora", "cod_ibge", *label_columns)
    seen_keys = {tuple(fact[name] for name in key_columns) for fact in existing_facts}
    inserted_rows, audit_rows = [], []
    for source_id, readable, files in sorted(_sources(data_dir, feed, unpacked)):
        outcome_counts = Counter()
        for origin, parsed in files:
            for key, counts in _candidate_rows(parsed, feed, carrier_ids):
                valid = (
                    1 <= key[1] <= 12
                    and key[3] in valid_codes
                    and all(-(2**31) <= (count or 0) < 2**31 for count in counts)
                    and all(
                        len(text or "") <= limit
                        for text, limit in zip(key[4:], (30, 20))
                    )
                )
                outcome = (
                    "rejected"
                    if not valid
                    else "skipped" if key in seen_keys else "inserted"
                )
                outcome_counts[outcome] += 1
                if outcome == "inserted":
                    seen_keys.add(key)
                    inserted_rows.append(
                        (date(key[0], key[1], 1), *key, *counts, origin)
                    )
        status = (
            "erro"
            if not readable
            else "parcial" if outcome_counts["rejected"] else "sucesso"
        )
        audit_counts = (
            outcome_counts[name] for name in ("inserted", "skipped", "rejected")
        )
        audit_rows.append((f"fato_{feed.name}", source_id, status, *audit_counts))
    return inserted_rows, audit_rows


def _sources(
    data_dir: str, feed: rules.Feed, unpacked: bool
) -> Iterator[tuple[int, bool, list]]:
    for row in read_table_rows(
        data_dir, "arquivos_csv" if unpacked else "arquivos_zip"
    ):
        if row["servico"] != feed.name:
            continue
        if not unpacked:
            files = [
                (n if feed == rules.MOBILE else row["origem"], f)
                for _, n, f in parse_selected_members(row)
            ]
            yield row["id_arquivo"], members(row) is not None, files
        elif row["nome"].lower().endswith(".csv"):
            parsed = parse(row["conteudo"])
            yield row["id_csv"], parsed.status in ("ok", "empty"), [
                (row["nome"], parsed)
            ]
