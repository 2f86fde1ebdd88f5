"""Business rules for the two feeds, defined as data so that operators can accept other rule sets."""

from collections.abc import Mapping
from dataclasses import dataclass

LabelClasses = Mapping[str, tuple[str, ...]]

# The reference month column, stored as the first day of the month.
MONTH = "data_referencia"


@dataclass(frozen=True)
class YearWindow:
    """An inclusive range of years to load."""

    first: int = 2020
    last: int = 2025

    def __post_init__(self) -> None:
        if not 1 <= self.first <= self.last <= 9999:
            raise ValueError(f"not a range of years: {self.first} to {self.last}")

    @property
    def years(self) -> range:
        return range(self.first, self.last + 1)


DEFAULT_WINDOW = YearWindow()

# Smaller numbers in a file name are not interpreted as years.
EARLIEST_EXTRACT_YEAR = 2005

# Maps substrings of an uppercased company name to carriers; the first match wins.
CARRIER_RULES = {
    "CLARO": "Claro",
    "TELEFONICA": "Vivo",
    "TELEFÔNICA": "Vivo",
    "VIVO": "Vivo",
    "TIM": "TIM",
    "OI": "Oi",
    "SKY": "SKY",
}
OTHER_CARRIER = "Outras"

# Access classes and the substrings used to classify an uppercased label.
BILLING: LabelClasses = {"prepago": ("PRÉ", "PRE"), "pospago": ("PÓS", "POS")}
GENERATIONS: LabelClasses = {"2g": ("2G",), "3g": ("3G",), "4g": ("4G",), "5g": ("5G",)}
MEDIA: LabelClasses = {
    "fibra": ("FIBRA", "FTT"),
    "cabo": ("CABO", "HFC"),
    "xdsl": ("DSL",),
    "radio": ("RÁDIO", "RADIO", "WI-FI", "WIMAX"),
    "satelite": ("SATÉL", "SATEL"),
}

# Municipality codes that are flagged as state capitals.
CAPITAL_CODES = (
    1100205,
    1200401,
    1302603,
    1400100,
    1501402,
    1600303,
    1721000,
    2111300,
    2211001,
    2304400,
    2408102,
    2507507,
    2611606,
    2800308,
    2900702,
    2927408,
    3106200,
    3205309,
    3304557,
    3550308,
    4106902,
    4205407,
    4314902,
    5002704,
    5103403,
    5208707,
    5300108,
)

# Cell values that are treated as null in an extract.
MISSING_CELLS = (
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
)


@dataclass(frozen=True)
class Feed:
    """File naming and header conventions for one service.

    `headers` maps each canonical column to its normalised header aliases, in priority order.
    Archive members are read only if their lowercased name contains `member_marker`.
    """

    name: str
    headers: Mapping[str, tuple[str, ...]]
    member_marker: str = ""
    may_be_wide: bool = False


MOBILE = Feed(
    name="movel",
    headers={
        "ano": ("ano",),
        "mes": ("mês", "mes"),
        "cod_ibge": (
            "código_ibge_município",
            "codigo_ibge_municipio",
            "cod_municipio_ibge",
        ),
        "empresa": ("empresa",),
        "tecnologia_geracao": ("tecnologia_geração", "tecnologia_geracao"),
        "modalidade_de_cobranca": ("modalidade_de_cobrança", "modalidade_de_cobranca"),
        "acessos": ("acessos",),
    },
    member_marker="_colunas",
    may_be_wide=True,
)

BROADBAND = Feed(
    name="banda_larga",
    headers={
        "ano": ("ano",),
        "mes": ("mes",),
        "cod_ibge": ("cod_municipio_ibge", "codigo_municipio_ibge"),
        "empresa": ("empresa", "prestadora"),
        "tecnologia": ("tecnologia", "meio_acesso"),
        "velocidade": ("velocidade", "faixa_velocidade"),
        "acessos": ("acessos", "quantidade"),
    },
)

FEEDS = (MOBILE, BROADBAND)


def count_columns(classes: LabelClasses) -> tuple[str, ...]:
    """Return the names of the fact columns that hold the counts for `classes`."""
    return tuple(f"acessos_{name}" for name in classes)


MOBILE_COUNTS = ("acessos_total", *count_columns(BILLING), *count_columns(GENERATIONS))
BROADBAND_COUNTS = ("acessos_total", *count_columns(MEDIA))
