"""The daily Markdown report, written in Spanish for the shop's team. One row per day."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
)

from footfall.functions.text import null_if_empty
from footfall.operators.funnels import step_labels
from footfall.rules import SessionRules

# Readers and downstream tools depend on the exact headline, empty-table placeholder and file name.
HEADLINE = "Usuarios únicos {users}; sesiones {sessions}; compras {purchases}."
NO_DATA = "_(sin datos)_"
FILE_NAME = "{day}-reporte.md"

TEMPLATE = """\
# Tráfico web del {day}

Lote {batch_id}, generado el {generated}.

## 1. Titular

{headline}

## 2. KPIs

| Indicador | Valor |
|---|--:|
| Usuarios únicos | {users} |
| Sesiones | {sessions} |
| Compras | {purchases} |
| Eventos | {events} |
| Páginas por sesión | {pages_per_session:0.00} |
| Minutos por sesión | {session_minutes:0.00} |

## 3. Páginas más vistas

{pages_table}

## 4. Eventos por dispositivo

{devices_table}

## 5. Sesiones por día

{days_table}

## 6. Embudo de compra

{funnel_table}

## 7. Calidad y cobertura

| Recuento | Valor |
|---|--:|
| Líneas rotas | {bad_lines} |
| Filas en bronce | {bronze_rows} |
| Filas rechazadas | {rejected_rows} |
| Filas en plata | {silver_rows} |
| Filas perdidas de bronce a plata | {lost_rows} |
| Cobertura | {coverage_pct:0.00}% |

## 8. Ubicaciones

- Plata: `{silver_root}/date={day}`
- Oro: `{gold_root}/date={day}`
- Reporte: `{report_root}/{file_name}`
"""

_TABLE_HEADERS = {
    "pages": "| Página | Vistas |\n|---|--:|\n",
    "devices": "| Dispositivo | Eventos | Cuota |\n|---|--:|--:|\n",
    "days": "| Fecha | Sesiones |\n|---|--:|\n",
    "funnel": "| Paso | Sesiones | Tasa del paso | Tasa total |\n|---|--:|--:|--:|\n",
}


def render_daily_report(
    daily_metrics: DataFrame,
    marts: Mapping[str, DataFrame],
    context: Mapping[str, str],
    rules: SessionRules = SessionRules(),
) -> DataFrame:
    """Add ``headline``, ``top_pages``, ``file_name`` and ``markdown`` to each day's metrics.

    Args:
        daily_metrics: One row per ``day`` with its ``batch_id``, KPIs and coverage.
        marts: Data marts keyed by name, each aggregated by ``date``.
        context: Values for ``generated``, ``silver_root``, ``gold_root`` and ``report_root``.
    """
    table_columns = {
        f"{name}_table": coalesce(concat(lit(header), name), lit(NO_DATA))
        for name, header in _TABLE_HEADERS.items()
    }
    text_columns = {
        "headline": render_template(HEADLINE),
        "file_name": render_template(FILE_NAME),
    }
    report_data = daily_metrics.join(_render_table_bodies(marts), "day", "left").fillna(
        {"top_pages": "", "funnel": _render_empty_funnel(rules)}
    )
    template_inputs = report_data.withColumns(
        table_columns
        | text_columns
        | {name: lit(value) for name, value in context.items()}
    )
    return template_inputs.select(
        *daily_metrics.columns,
        "top_pages",
        *text_columns,
        render_template(TEMPLATE).alias("markdown"),
    )


def render_template(template: str) -> Column:
    """Replace a template's ``{column}`` and ``{column:0.00}`` placeholders with each row's values."""
    parts = []
    for literal_text, field_name, format_spec, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name:
            parts.append(
                expr(
                    f"format_number({field_name}, '{format_spec}')"
                    if format_spec
                    else f"string({field_name})"
                )
            )
    return concat(*parts)


def _render_table_bodies(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Render each table body as one string per day. Each table has at most a few rows per day."""
    pages = marts["top_paths"].withColumn(
        "cell", regexp_replace("path", r"[\\|<\[]", r"\\$0")
    )
    sections = {
        "top_pages": (pages, "rank", "{path}={views}"),
        "pages": (pages, "rank", "| {cell} | {views} |"),
        "devices": (
            marts["device_usage"],
            "-events",
            "| {device} | {events} | {share_pct:0.0}% |",
        ),
        "days": (marts["sessions_per_day"], "0L", "| {date} | {sessions} |"),
        "funnel": (
            marts["funnel"],
            "step_no",
            "| {step} | {sessions} | {rate_step:0.0000} | {rate_overall:0.0000} |",
        ),
    }
    section_lines = [
        df.select(
            expr("date AS day"),
            lit(name).alias("section"),
            expr(f"{sort_key} AS place"),
            render_template(row_template).alias("line"),
        )
        for name, (df, sort_key, row_template) in sections.items()
    ]

    def render_body(name: str) -> Column:
        sorted_lines = expr(
            f"sort_array(collect_list(struct(place, line)) FILTER (WHERE section = '{name}')).line"
        )
        return null_if_empty(array_join(sorted_lines, "\n")).alias(name)

    return (
        reduce(DataFrame.unionByName, section_lines)
        .groupBy("day")
        .agg(*map(render_body, sections))
    )


def _render_empty_funnel(rules: SessionRules) -> str:
    """Render zero-count funnel rows so every step still appears on days without sessions."""
    all_sessions_label, *steps = step_labels(rules.steps)
    return f"| {all_sessions_label} | 0 | 1.0000 | 1.0000 |" + "".join(
        f"\n| {step} | 0 | 0.0000 | 0.0000 |" for step in steps
    )
