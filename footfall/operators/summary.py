"""Daily executive summary in Spanish, one row per day: day-over-day changes, their drivers and next steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    lit,
    nvl2,
    sort_array,
    struct,
    when,
)

from footfall.operators.funnels import build_funnel
from footfall.operators.metrics import compute_daily_kpi_change, compute_kpis
from footfall.operators.quality import count_quarantine_reasons
from footfall.operators.report import NO_DATA, render_template
from footfall.rules import SessionRules

FILE_NAME = "{day}-resumen.md"
FINDING_COLUMNS = (
    "sessions",
    "change_pct",
    "driver_device",
    "driver_change",
    "leak_step",
    "top_reason",
    "alert",
)

TEMPLATE = """\
# Resumen ejecutivo del {day}

**{headline}**

## 1. KPIs frente al día anterior

{kpi_table}

## 2. Embudo de compra

{funnel_table}

## 3. Dispositivos

{device_table}

## 4. Calidad de los datos

| Recuento | Valor |
|---|--:|
| Líneas rotas | {bad_lines} |
| Filas en bronce | {bronze_rows} |
| Filas rechazadas | {rejected_rows} |
| Filas en plata | {silver_rows} |
| Cobertura | {coverage_pct:0.00}% |

{reason_table}

## 5. Próximos pasos

{next_steps}
"""

_KPI_LABELS = {
    "users": "Usuarios únicos",
    "sessions": "Sesiones",
    "purchases": "Compras",
    "pages_per_session": "Páginas por sesión",
    "session_minutes": "Minutos por sesión",
}
_TABLE_HEADERS = {
    "kpi_table": "| Indicador | Valor | Día anterior | Cambio |\n|---|--:|--:|--:|\n",
    "funnel_table": "| Paso | Sesiones | Perdidas | Tasa del paso |\n|---|--:|--:|--:|\n",
    "device_table": "| Dispositivo | Cuota de eventos | Sesiones | Día anterior |\n|---|--:|--:|--:|\n",
    "reason_table": "| Motivo de cuarentena | Líneas |\n|---|--:|\n",
}
_HEADLINES = {
    "change_pct IS NULL": "{sessions} sesiones; no hay comparación con el día anterior.",
    "change_pct = 0": "{sessions} sesiones, las mismas que el día anterior.",
    "change_pct != 0": (
        "{sessions} sesiones, {change_pct:+0.0;-0.0}% frente al día anterior; "
        "el cambio viene sobre todo de {driver_device} ({driver_change:+0;-0})."
    ),
}
_NEXT_STEPS = {
    "alert": "- Atender la alerta de cuarentena, empezando por el motivo `{top_reason}`.",
    "leak_step IS NOT NULL": "- Revisar el paso {leak_step} del embudo, donde se pierden {leak_sessions} sesiones.",
    "change_pct < 0": "- Averiguar por qué bajan las sesiones en {driver_device}.",
    "change_pct > 0": "- Identificar qué trajo más sesiones en {driver_device}, para repetirlo.",
}


def render_executive_summary(
    daily_counts: DataFrame,
    sessions: DataFrame,
    device_usage: DataFrame,
    quarantine: DataFrame,
    rules: SessionRules = SessionRules(),
) -> DataFrame:
    """Return the ``FINDING_COLUMNS``, ``file_name`` and ``markdown`` for each ``day`` in ``daily_counts``.

    ``change_pct`` compares sessions with the previous calendar day and is null if either day has none.
    ``driver_device`` is the first-event device with the largest session change in that direction, and ``driver_change``
    is that change. ``leak_step`` is the funnel step with the largest drop-off, and ``top_reason`` is the most frequent
    quarantine reason. Ties are broken by lowest step number or by name, ascending.

    Args:
        daily_counts: Rows from the daily job's ``completed`` table.
        sessions: Sessions for those days and the day before each. Scanned multiple times.
        device_usage: Output of ``compute_device_usage``, grouped by date.
        quarantine: Quarantined lines for those days.
    """
    sections = [
        _build_kpi_section(sessions),
        _build_funnel_section(sessions, rules),
        _build_device_section(sessions, device_usage),
        _build_reason_section(quarantine),
    ]
    joined = reduce(
        lambda acc, section: acc.join(section, "day", "left"),
        sections,
        daily_counts.drop("sessions"),
    )
    driver = expr(
        "CASE WHEN change_pct > 0 THEN rise WHEN change_pct < 0 THEN fall END"
    )
    findings = joined.fillna(
        {"sessions": 0, **dict.fromkeys(_TABLE_HEADERS, NO_DATA)}
    ).withColumns(
        {
            "driver_device": driver["device"],
            "driver_change": driver["moved"],
            "alert": col("quarantine_alert"),
        }
    )
    headlines, steps = (
        [
            when(expr(condition), render_template(template))
            for condition, template in templates.items()
        ]
        for templates in (_HEADLINES, _NEXT_STEPS)
    )
    next_steps = nvl2(
        coalesce(*steps), concat_ws("\n", *steps), lit("- Nada requiere atención.")
    )
    summaries = findings.withColumns(
        {"headline": coalesce(*headlines), "next_steps": next_steps}
    )
    return summaries.select(
        "day",
        *FINDING_COLUMNS,
        render_template(FILE_NAME).alias("file_name"),
        render_template(TEMPLATE).alias("markdown"),
    )


def _build_kpi_section(sessions: DataFrame) -> DataFrame:
    kpi_position = array_position(lit(list(_KPI_LABELS)), col("kpi")).cast("int")
    display_columns = {
        "label": element_at(lit(list(_KPI_LABELS.values())), kpi_position),
        "before": coalesce(render_template("{previous_value:0.##}"), lit("-")),
        "change": coalesce(render_template("{change_pct:+0.0;-0.0}%"), lit("-")),
    }
    changes = compute_daily_kpi_change(
        compute_kpis(sessions, by=["date"]), list(_KPI_LABELS)
    ).withColumns(display_columns)
    return changes.groupBy(expr("date AS day")).agg(
        expr("bigint(max(value) FILTER (WHERE kpi = 'sessions')) AS sessions"),
        expr("max(change_pct) FILTER (WHERE kpi = 'sessions') AS change_pct"),
        _table(
            "kpi_table",
            kpi_position,
            "| {label} | {value:0.##} | {before} | {change} |",
        ),
    )


def _build_funnel_section(sessions: DataFrame, rules: SessionRules) -> DataFrame:
    drop_off_expr = "nvl(lag(sessions) OVER (PARTITION BY date ORDER BY step_no) - sessions, 0) AS lost"
    return (
        build_funnel(sessions, rules, by=["date"])
        .selectExpr("*", drop_off_expr)
        .groupBy(expr("date AS day"))
        .agg(
            expr(
                "min_by(step_no, struct(-lost, step_no)) FILTER (WHERE lost > 0) AS leak_step"
            ),
            expr("max(lost) AS leak_sessions"),
            _table(
                "funnel_table",
                col("step_no"),
                "| {step} | {sessions} | {lost} | {rate_step:0.0000} |",
            ),
        )
    )


def _build_device_section(sessions: DataFrame, device_usage: DataFrame) -> DataFrame:
    """Compare sessions per device day over day. Each counts as ``now`` on its date and ``before`` on the next."""
    session_counts = sessions.groupBy(
        "date", expr("nvl(device_first, '(none)') AS device")
    ).count()
    stacked = session_counts.selectExpr(
        "device", "stack(2, date, count, 0L, date + 1, 0L, count) AS (day, now, before)"
    )
    shares = device_usage.selectExpr("device", "date AS day", "share_pct")
    grouped = stacked.unionByName(shares, allowMissingColumns=True).groupBy(
        "day", "device"
    )
    totals = grouped.agg(
        *(
            expr(f"nvl(sum({name}), 0) AS {name}")
            for name in ("now", "before", "share_pct")
        )
    )
    return (
        totals.selectExpr("*", "now - before AS moved")
        .groupBy("day")
        .agg(
            expr("min_by(struct(device, moved), struct(-moved, device)) AS rise"),
            expr("min_by(struct(device, moved), struct(moved, device)) AS fall"),
            _table(
                "device_table",
                -col("now"),
                "| {device} | {share_pct:0.0}% | {now} | {before} |",
            ),
        )
    )


def _build_reason_section(quarantine: DataFrame) -> DataFrame:
    return (
        count_quarantine_reasons(quarantine)
        .groupBy("day")
        .agg(
            expr("min_by(reason, struct(-lines, reason)) AS top_reason"),
            _table("reason_table", -col("lines"), "| {reason} | {lines} |"),
        )
    )


def _table(name: str, sort_key: Column, row_template: str) -> Column:
    """Aggregate a day's rows into a Markdown table. Assumes only a few rows per day."""
    lines = sort_array(
        collect_list(
            struct(sort_key.alias("place"), render_template(row_template).alias("line"))
        )
    )["line"]
    return concat(lit(_TABLE_HEADERS[name]), array_join(lines, "\n")).alias(name)
