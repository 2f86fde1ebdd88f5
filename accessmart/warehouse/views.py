"""The three reporting views.

Each is defined once, as a SQL template with table placeholders. The warehouse registers it as a
catalog view, and `View.over` runs the same SQL on DataFrames. Facts are aggregated before dimension
names are joined, which keeps the names out of the shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from accessmart.functions.numbers import percentage_sql
from accessmart.operators.dimensions import with_state
from accessmart.operators.frames import TableReader
from accessmart.rules import MEDIA, count_columns


@dataclass(frozen=True)
class View:
    """A reporting view over the fact table named by `facts`.

    In `sql`, `{facts}` refers to that table and `{located_facts}` to it enriched with `sigla_uf`.
    """

    name: str
    facts: str
    sql: str

    def definition(self, qualified_names: Mapping[str, str]) -> str:
        """Render the view's SQL using the given qualified table names."""
        fact_table = qualified_names[self.facts]
        join_sql = (
            f"{fact_table} JOIN {qualified_names['dim_municipios']} USING (cod_ibge)"
        )
        return self.sql.format(
            facts=fact_table, located_facts=join_sql, **qualified_names
        )

    def over(self, reader: TableReader, facts_df: DataFrame | None = None) -> DataFrame:
        """Run the query on tables from `reader`; `facts_df` optionally overrides the fact table."""
        facts_df = reader(self.facts) if facts_df is None else facts_df

        def resolve_table(name: str) -> DataFrame:
            if name == "located_facts":
                return with_state(facts_df, reader)
            return facts_df if name == "facts" else reader(name)

        placeholders = {name for _, name, _, _ in Formatter().parse(self.sql) if name}
        return facts_df.sparkSession.sql(
            self.sql, **{name: resolve_table(name) for name in placeholders}
        )


MARKET_SHARE = View(
    "vw_market_share_movel",
    "fato_movel",
    f"""
    WITH by_carrier AS (
        SELECT data_referencia, ano, mes, sigla_uf, id_operadora, sum(acessos_total) AS acessos
        FROM {{located_facts}}
        GROUP BY ALL
    ), with_total AS (
        SELECT *, sum(acessos) OVER (PARTITION BY data_referencia, sigla_uf) AS total_uf
        FROM by_carrier JOIN {{dim_operadoras}} USING (id_operadora)
    )
    SELECT data_referencia, ano, mes, sigla_uf, nome_estado, nome_regiao, nome_operadora,
        grupo_economico, acessos, total_uf,
        {percentage_sql("acessos", "total_uf")} AS market_share_pct
    FROM with_total JOIN {{dim_estados}} USING (sigla_uf) JOIN {{dim_regioes}} USING (id_regiao)
    """,
)

TECHNOLOGY_MIX = View(
    "vw_banda_larga_tecnologia",
    "fato_banda_larga",
    f"""
    WITH by_technology AS (
        SELECT data_referencia, ano, mes, sigla_uf, tecnologia, sum(acessos_total) AS acessos,
            {", ".join(f"sum({name}) AS {name}" for name in count_columns(MEDIA))}
        FROM {{located_facts}}
        GROUP BY ALL
    )
    SELECT data_referencia, ano, mes, nome_regiao, sigla_uf, tecnologia, acessos,
        {", ".join(count_columns(MEDIA))}
    FROM by_technology JOIN {{dim_estados}} USING (sigla_uf) JOIN {{dim_regioes}} USING (id_regiao)
    """,
)


def penetration_view(missing_as_zero: bool = False) -> View:
    """Build the 4G/5G view. The share is null if either count is null, unless `missing_as_zero`."""
    total_4g5g_sql = "acessos_4g + acessos_5g"
    if missing_as_zero:
        total_4g5g_sql = "coalesce(acessos_4g, 0) + coalesce(acessos_5g, 0)"
    return View(
        "vw_penetracao_4g5g_municipio",
        "fato_movel",
        f"""
        WITH by_municipality AS (
            SELECT cod_ibge, data_referencia, sum(acessos_total) AS acessos_total,
                sum(acessos_4g) AS acessos_4g, sum(acessos_5g) AS acessos_5g
            FROM {{facts}}
            WHERE data_referencia = (SELECT max(data_referencia) FROM {{facts}})
            GROUP BY ALL
        )
        SELECT cod_ibge, nome_municipio, sigla_uf, nome_estado, nome_regiao, data_referencia,
            acessos_total, acessos_4g, acessos_5g,
            {percentage_sql(total_4g5g_sql, "acessos_total")} AS pct_4g5g
        FROM by_municipality JOIN {{dim_municipios}} USING (cod_ibge)
            JOIN {{dim_estados}} USING (sigla_uf) JOIN {{dim_regioes}} USING (id_regiao)
        """,
    )


VIEWS = (MARKET_SHARE, TECHNOLOGY_MIX, penetration_view())
