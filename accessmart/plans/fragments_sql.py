"""DuckDB expressions shared by the SQL versions of the jobs.

The rules are deliberately duplicated rather than imported, so a bug in either copy is detectable.
"""

MOBILE_COUNTS = [
    f"acessos_{name}" for name in "total prepago pospago 2g 3g 4g 5g".split()
]
MEDIUM_COUNTS = [f"acessos_{name}" for name in "fibra cabo xdsl radio satelite".split()]
BROADBAND_COUNTS = ["acessos_total", *MEDIUM_COUNTS]

MOBILE_KEY = "data_referencia, id_operadora, cod_ibge"
BROADBAND_KEY = f"{MOBILE_KEY}, tecnologia, velocidade_contratada"

FITS_INT = "BETWEEN -2147483648 AND 2147483647"
KNOWN_CODE = "IN (SELECT cod_ibge FROM dim_municipios)"
UTC_DAY = "make_timestamp(epoch_us(recebido_em))::DATE"
COMPANY = "nullif(upper(trim(empresa, ' ')), '')"


def for_each_column(template: str, columns: list[str], separator: str = ", ") -> str:
    """Render the template for each column, replacing `#` with its name, and join the results."""
    return separator.join(template.replace("#", column) for column in columns)


def parse_number(column: str) -> str:
    value = f"try_cast(trim({column}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({column}, '{pattern}') AND abs({value}) < 1e15, {value}, NULL)"


def whole(column: str) -> str:
    return f"if({parse_number(column)} % 1 = 0, {parse_number(column)}, NULL)::BIGINT"


def parse_truncated_int(column: str, default: int) -> str:
    return f"coalesce(trunc({parse_number(column)}), {default})::BIGINT"


def total(column: str) -> str:
    return f"coalesce(sum({column}), 0)::BIGINT"


def percentage(numerator: str, denominator: str) -> str:
    numerator = f"({numerator})::HUGEINT"
    denominator = f"({denominator})::HUGEINT"
    basis_points = f"(abs({numerator}) * 20000 + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({basis_points}))::DOUBLE / 100"


def qualify_first_row(key: str, order_by: str = "posicao") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def dated_lines(table: str) -> str:
    """Cast numeric columns and keep lines with a valid 2020-2025 month and an integer IBGE code."""
    return f"""
    SELECT * REPLACE (trunc(ano)::INT AS ano),
        make_date(trunc(ano)::INT, mes::INT, 1) AS data_referencia
    FROM (
        SELECT * REPLACE ({parse_number("ano")} AS ano, {whole("mes")} AS mes,
            {whole("cod_ibge")} AS cod_ibge, {parse_truncated_int("acessos", 0)} AS acessos)
        FROM {table}
    )
    WHERE ano BETWEEN 2020 AND 2025 AND mes BETWEEN 1 AND 12 AND cod_ibge IS NOT NULL
    """
