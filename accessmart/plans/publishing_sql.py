"""DuckDB SQL for the data that the `publishing` jobs are expected to read back."""

from accessmart.plans.fragments_sql import MOBILE_COUNTS, for_each_column

DATABASE_BATCH_SINK = f"""
SELECT data_referencia::VARCHAR AS data_referencia, id_operadora, cod_ibge, nome_operadora,
    {for_each_column("#", MOBILE_COUNTS)}, fonte_arquivo,
    if(data_referencia < max(data_referencia) OVER (), 1, 2) AS delivery
FROM fato_movel JOIN dim_operadoras USING (id_operadora)
"""

EXPORT_MOBILE_WIDE = f"""
SELECT ano, cod_ibge, nome_municipio, nome_operadora,
    {for_each_column("any_value(acessos_total) FILTER (mes = #) AS m#", [f"{m:02d}" for m in range(1, 13)])}
FROM fato_movel JOIN dim_operadoras USING (id_operadora) JOIN dim_municipios USING (cod_ibge)
GROUP BY ALL
"""
