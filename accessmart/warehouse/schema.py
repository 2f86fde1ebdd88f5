"""Warehouse table definitions: four dimensions, two monthly fact tables and an audit log.

Counts are monthly snapshots and thus semi-additive: sum them across any dimension except time.
"""

from dataclasses import dataclass, replace

from accessmart.operators.constraints import (
    Check,
    ForeignKey,
    RowRule,
    max_length,
    within_int,
)
from accessmart.rules import (
    BROADBAND_COUNTS,
    MEDIA,
    MOBILE_COUNTS,
    MONTH,
    count_columns,
)

SPEED_LENGTH = 20
TECHNOLOGY_LENGTH = 30


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL expression used when a write omits the column."""

    name: str
    type: str
    required: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition with its unique `key` and the validation `rules` that rows must pass.

    `identity` names the column whose IDs are generated on insert. A `monthly` table is partitioned
    by `data_referencia`.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    rules: tuple[RowRule, ...] = ()
    identity: str | None = None
    monthly: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def nullable_key(self) -> list[str]:
        return [name for name in self.key if name not in self.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


VALID_MONTH = Check("month", "mes BETWEEN 1 AND 12")
KNOWN_CARRIER = ForeignKey("carrier", "id_operadora", "dim_operadoras")
KNOWN_MUNICIPALITY = ForeignKey("municipality", "cod_ibge", "dim_municipios")
VALID_CARRIER_TYPE = Check(
    "carrier_type", "tipo_operadora IN ('MNO', 'MVNO', 'ISP', 'Outra')"
)

REGIONS = Table(
    "dim_regioes",
    (
        Field("id_regiao", "bigint", required=True),
        Field("nome_regiao", "string", required=True),
    ),
    key=("nome_regiao",),
    rules=(max_length("name_length", nome_regiao=20),),
    identity="id_regiao",
)

STATES = Table(
    "dim_estados",
    (
        Field("id_estado", "bigint", required=True),
        Field("sigla_uf", "string", required=True),
        Field("nome_estado", "string", required=True),
        Field("id_regiao", "bigint", required=True),
    ),
    key=("sigla_uf",),
    rules=(
        max_length("name_length", sigla_uf=2, nome_estado=50),
        ForeignKey("region", "id_regiao", REGIONS.name),
    ),
    identity="id_estado",
)

MUNICIPALITIES = Table(
    "dim_municipios",
    (
        Field("cod_ibge", "bigint", required=True),
        Field("nome_municipio", "string", required=True),
        Field("sigla_uf", "string", required=True),
        Field("capital", "boolean", required=True, default="false"),
    ),
    key=("cod_ibge",),
    rules=(
        Check("no_name", "nome_municipio IS NOT NULL"),
        max_length("name_length", nome_municipio=100),
        within_int("range", "cod_ibge"),
        ForeignKey("state", "sigla_uf", STATES.name),
    ),
)

CARRIERS = Table(
    "dim_operadoras",
    (
        Field("id_operadora", "bigint", required=True),
        Field("nome_operadora", "string", required=True),
        Field("grupo_economico", "string"),
        Field("tipo_operadora", "string"),
        Field("ativa", "boolean", required=True, default="true"),
    ),
    key=("nome_operadora",),
    rules=(
        VALID_CARRIER_TYPE,
        max_length("name_length", nome_operadora=100, grupo_economico=100),
    ),
    identity="id_operadora",
)

_FACT_COMMON_FIELDS = (
    Field("id", "bigint", required=True),
    Field("ano", "smallint", required=True),
    Field("mes", "smallint", required=True),
    Field(MONTH, "date", required=True),
    Field("id_operadora", "bigint", required=True),
    Field("cod_ibge", "bigint", required=True),
)
_LOAD_TIME = Field(
    "inserido_em", "timestamp", required=True, default="current_timestamp()"
)
_FACT_LINEAGE = (_LOAD_TIME, Field("fonte_arquivo", "string"))

MOBILE_FACTS = Table(
    "fato_movel",
    (
        *_FACT_COMMON_FIELDS,
        *(Field(name, "int") for name in MOBILE_COUNTS),
        *_FACT_LINEAGE,
    ),
    key=(MONTH, "id_operadora", "cod_ibge"),
    rules=(VALID_MONTH, KNOWN_MUNICIPALITY, within_int("range", *MOBILE_COUNTS)),
    identity="id",
    monthly=True,
)

# Mobile fact schema for a trial restatement: `restated` is true for the rows it changed.
FLAGGED_MOBILE_FACTS = replace(
    MOBILE_FACTS, fields=(*MOBILE_FACTS.fields, Field("restated", "boolean"))
)

BROADBAND_FACTS = Table(
    "fato_banda_larga",
    (
        *_FACT_COMMON_FIELDS,
        Field("acessos_total", "int"),
        Field("velocidade_contratada", "string"),
        Field("tecnologia", "string"),
        *(Field(name, "int") for name in count_columns(MEDIA)),
        *_FACT_LINEAGE,
    ),
    key=(*MOBILE_FACTS.key, "tecnologia", "velocidade_contratada"),
    rules=(
        VALID_MONTH,
        KNOWN_MUNICIPALITY,
        within_int("range", *BROADBAND_COUNTS),
        max_length("speed_length", velocidade_contratada=SPEED_LENGTH),
        max_length("technology_length", tecnologia=TECHNOLOGY_LENGTH),
    ),
    identity="id",
    monthly=True,
)

AUDIT_LOG = Table(
    "etl_log",
    (
        Field("id", "bigint", required=True),
        Field("tabela_destino", "string", required=True),
        Field("arquivo_origem", "string", required=True),
        Field(MONTH, "date"),
        Field("status", "string", required=True),
        Field("linhas_inseridas", "bigint"),
        Field("linhas_ignoradas", "bigint"),
        Field("linhas_erro", "bigint"),
        Field("mensagem_erro", "string"),
        Field(
            "executado_em", "timestamp", required=True, default="current_timestamp()"
        ),
    ),
    key=("id",),
    rules=(
        Check("status", "status IN ('sucesso', 'erro', 'parcial')"),
        max_length("name_length", tabela_destino=50),
    ),
    identity="id",
)

# Auxiliary table: files and archive members skipped during loads, with the reason.
SKIPPED_FILES = Table(
    "arquivos_ignorados",
    (
        Field("arquivo_origem", "string", required=True),
        Field("member_position", "int", required=True),
        Field("membro", "string", required=True),
        Field("servico", "string", required=True),
        Field("status", "string", required=True),
        _LOAD_TIME,
    ),
    key=("arquivo_origem", "member_position"),
)

# Auxiliary table: history of every file delivery detected in a landing directory.
RECEIVED_FILES = Table(
    "arquivos_recebidos",
    (
        Field("id_arquivo", "bigint", required=True),
        Field("servico", "string", required=True),
        Field("caminho", "string", required=True),
        Field("modificado_em", "timestamp", required=True),
        Field("tamanho", "bigint", required=True),
        _LOAD_TIME,
    ),
    key=("caminho", "modificado_em", "tamanho"),
    identity="id_arquivo",
)

BASE_DIMENSIONS = (REGIONS, STATES, CARRIERS)
FACTS = (MOBILE_FACTS, BROADBAND_FACTS)
LOAD_TARGETS = (MUNICIPALITIES, *FACTS)
TABLES = {table.name: table for table in (*BASE_DIMENSIONS, *LOAD_TARGETS, AUDIT_LOG)}

# Sort key for incoming rows: source archive or document, then archive member, then line.
LOAD_ORDER = ("source_id", "member_position", "posicao")


def staging_fields(table: Table) -> tuple[Field, ...]:
    """Return the staging schema: load order and data columns, with integers widened to bigint."""
    data_fields = (
        Field(field.name, "bigint" if field.type.endswith("int") else field.type)
        for field in table.fields
        if field.name != table.identity and field != _LOAD_TIME
    )
    return (*(Field(name, "bigint") for name in LOAD_ORDER), *data_fields)


def quarantine_of(table: Table) -> Table:
    """Return the quarantine table for incoming rows that fail validation for `table`."""
    fields = staging_fields(table)
    metadata_fields = (Field("reasons", "string", required=True), _LOAD_TIME)
    return Table(
        f"quarentena_{table.name}",
        (*fields, *metadata_fields),
        key=tuple(field.name for field in fields),
    )


def withdrawn_facts_table(table: Table) -> Table:
    """Return the auxiliary table that archives facts removed from `table`."""
    return Table(f"retirados_{table.name}", table.fields, key=(table.identity,))
