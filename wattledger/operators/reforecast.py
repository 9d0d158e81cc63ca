"""Re-run the cost model on forecast capital spend.

Each forecast is paired with its project's current model run. Capex, the tax credit and depreciation come from the
forecast; operating costs, generation and tax terms come from the model run. All forecasts of a project share
one model run, so joins to the model are salted to avoid skew.

Spark estimates an unpivoted sheet's size from only a few of its columns, regardless of the number of months, and
would collect it to the driver for a broadcast join. Joins on these rows therefore use a sort-merge hint, as do joins
on runs and plants, whose sizes Spark estimates from highly compressed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numbers import round_to_cents
from wattledger.functions.sql import (
    with_columns,
    is_in,
    literal,
    running_total,
    aggregate_by,
    union_all,
)
from wattledger.operators import (
    facts,
    forecast,
    generation,
    inputs,
    lcoe,
    opex,
    silver,
    tax,
)
from wattledger.operators.method import OpexSource
from wattledger.operators.partitioning import salted_join, repartition_by_key
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.runs import get_distinct_runs, get_latest_runs
from wattledger.operators.selection import Selection
from wattledger.operators.timeline import schedule_plants
from wattledger.technologies import TAX_CREDIT_TECHNOLOGIES, FACILITY, PLANT_KEYS

FORECAST_PLANT = ["forecast_run_id", "technology"]


def get_current_model_runs(raw_inputs: DataFrame) -> DataFrame:
    """Return each project's latest ``current_forecast`` run that has a timeline section."""
    candidates = raw_inputs.filter(
        f"run_type = 'current_forecast' AND {inputs.TIMELINE.rows}"
    )
    return get_latest_runs(
        get_distinct_runs(candidates, "project_id", "pushed_at")
    ).select("project_id", "run_id")


def paired_capex(raw_forecast: DataFrame, raw_inputs: DataFrame) -> DataFrame:
    """Return each forecast's monthly spend by category with its model run id, excluding projects with no model run."""
    model_runs = get_current_model_runs(raw_inputs).withColumnRenamed(
        "run_id", "lcoe_run_id"
    )
    forecast_runs = get_distinct_runs(raw_forecast, "project_id").hint("merge")
    run_pairs = salted_join(forecast_runs, model_runs, ["project_id"], salt_by="run_id")
    spend = forecast.capex_inputs(forecast.unpivot_forecast(raw_forecast))
    return (
        spend.hint("merge")
        .join(run_pairs.drop("project_id"), "run_id")
        .selectExpr(
            "run_id AS forecast_run_id",
            "technology",
            "major_category",
            "forecast_date",
            "lcoe_run_id",
            "project_id",
            "is_pre_cod_opex",
            "monthly_spend_usd",
        )
    )


def get_paired_model_runs(capex: DataFrame) -> Selection:
    """Select the model runs referenced by a stored ``paired_capex`` table. Only these runs need to be costed."""
    return Selection(capex.selectExpr("lcoe_run_id AS run_id").distinct())


def carried_opex(capex: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Return the model run's lifetime operating cost per technology for each forecast in ``paired_capex``."""
    plants = schedule_plants(
        portfolio.plants(*opex.parts_of(opex.COMPONENTS[OpexSource.LIFETIME_TOTALS]))
    )
    totals = aggregate_by(
        opex.opex_spans(plants, OpexSource.LIFETIME_TOTALS).filter("month IS NOT NULL"),
        PLANT_KEYS,
        total_opex_usd=round_to_cents("sum(total_opex_monthly_usd * months)"),
        gas_fuel_usd=round_to_cents("sum(gas_fuel_monthly_usd * months)"),
    )
    return _join_paired_forecasts(capex, totals).selectExpr(
        *FORECAST_PLANT,
        "lcoe_run_id",
        "total_opex_usd",
        "gas_fuel_usd",
        f"{round_to_cents('total_opex_usd - gas_fuel_usd')} AS opex_ex_fuel_usd",
    )


def carried_generation(capex: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Return the model run's monthly generation for each forecast. Plants are joined before expanding into months."""
    plants = schedule_plants(portfolio.plants(*generation.PARTS))
    months = facts.generating_months(
        repartition_by_key(_join_paired_forecasts(capex, plants), "forecast_run_id")
    )
    return months.select(
        *FORECAST_PLANT,
        "calendar_month_end",
        "lcoe_run_id",
        "operating_year_num",
        "monthly_generation_mwh",
    )


def tax_basis(capex: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Compute the tax credit and depreciable bases from forecast capex, using the model run's fees and tax terms."""
    tax_terms = _join_paired_forecasts(
        capex, portfolio.plants(*silver.TAX_TERMS).filter(inputs.TAX_ATTRIBUTES.flag)
    )
    totals = _sum_capital_spend(capex).hint("merge")
    with_capex = with_columns(
        tax_terms.join(totals, FORECAST_PLANT, "left"),
        forecast_capex_usd="nvl(capex_usd, 0)",
    )
    return silver.with_tax_basis(with_capex, capex="forecast_capex_usd").selectExpr(
        *FORECAST_PLANT,
        "lcoe_run_id",
        "forecast_capex_usd",
        *silver.TAX_BASIS_COLUMNS,
        "effective_tax_rate",
    )


def depreciation(tax_bases: DataFrame, macrs_schedule: DataFrame) -> DataFrame:
    """Compute the annual tax shield from ``tax_basis`` output. The schedule runs one year past the recovery period."""
    years = tax_bases.selectExpr(
        "*", f"explode(sequence(1L, {tax.RECOVERY_YEARS} + 1L)) AS year_num"
    )
    # Safe to broadcast: the schedule is a fixed-size lookup table with one row per recovery year (21 rows).
    return years.join(F.broadcast(macrs_schedule), "year_num").selectExpr(
        *FORECAST_PLANT,
        "year_num AS macrs_year_num",
        "lcoe_run_id",
        f"{tax.MACRS_CLASS} AS macrs_class",
        f"{round_to_cents(tax.YEARLY_SHIELD)} AS annual_dep_shield_usd",
    )


def compute_forecast_lcoe(
    capex: DataFrame,
    tax_bases: DataFrame,
    tax_shields: DataFrame,
    model_results: DataFrame,
) -> DataFrame:
    """Recompute ``facility_lcoe`` rows with forecast capex and its tax benefits, keeping the model's LCOE for comparison."""
    itc_expr = f"IF({is_in('technology', TAX_CREDIT_TECHNOLOGIES)}, net_itc_usd, 0)"
    amounts = union_all(
        [
            _filter_capital_spend(capex).selectExpr(
                *FORECAST_PLANT,
                "monthly_spend_usd AS capex",
                "0D AS itc",
                "0D AS dep_shield",
            ),
            tax_bases.selectExpr(
                *FORECAST_PLANT, "0D AS capex", f"{itc_expr} AS itc", "0D AS dep_shield"
            ),
            tax_shields.selectExpr(
                *FORECAST_PLANT,
                "0D AS capex",
                "0D AS itc",
                "annual_dep_shield_usd AS dep_shield",
            ),
        ]
    )
    measures = ("capex", "itc", "dep_shield")
    plant_totals = aggregate_by(
        amounts,
        FORECAST_PLANT,
        **{name: round_to_cents(f"sum({name})") for name in measures},
    )
    df = _join_paired_forecasts(capex, model_results).join(
        plant_totals, FORECAST_PLANT, "left"
    )

    df = with_columns(
        df,
        **{
            f"all_{name}": f"sum({name}) OVER (PARTITION BY forecast_run_id)"
            for name in measures
        },
    )
    is_facility = f"technology = {literal(FACILITY)}"
    df = with_columns(
        df,
        **{
            f"total_{name}_usd": round_to_cents(
                f"nvl(IF({is_facility}, all_{name}, {name}), 0)"
            )
            for name in measures
        },
    )
    return with_columns(df, net_cost=round_to_cents(lcoe.NET_COST)).selectExpr(
        *FORECAST_PLANT,
        "lcoe_run_id",
        f"{lcoe.unit_cost('net_cost', 'lcoe_denominator')} AS lcoe_usd_per_unit",
        "lcoe_usd_per_unit AS model_lcoe_usd_per_unit",
        "lcoe_denominator_unit",
        "net_cost AS lcoe_numerator_usd",
        "lcoe_denominator",
        "total_capex_usd",
        "total_opex_usd",
        "total_itc_usd",
        "total_dep_shield_usd",
    )


def compare_spend_curves(capex: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Compare monthly and cumulative capex between forecast and model, for every month in which either has spend."""
    keys = [*FORECAST_PLANT, "calendar_month_end", "lcoe_run_id"]
    forecast_spend = with_columns(
        _filter_capital_spend(capex), calendar_month_end="forecast_date"
    )
    model_spend = _join_paired_forecasts(capex, portfolio.capex_spend())
    combined = forecast_spend.selectExpr(
        *keys, "monthly_spend_usd AS forecast", "0D AS model"
    ).unionByName(
        model_spend.selectExpr(*keys, "0D AS forecast", "monthly_capex_usd AS model")
    )
    by_plant = combined.repartition(*FORECAST_PLANT)
    return with_columns(
        aggregate_by(
            by_plant,
            keys,
            forecast_capex_usd="sum(forecast)",
            model_capex_usd="sum(model)",
        ),
        cumulative_forecast_usd=running_total(
            "forecast_capex_usd", FORECAST_PLANT, "calendar_month_end"
        ),
        cumulative_model_usd=running_total(
            "model_capex_usd", FORECAST_PLANT, "calendar_month_end"
        ),
    )


def _join_paired_forecasts(capex: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Join each model run's rows to every forecast paired with that run."""
    run_pairs = capex.select("forecast_run_id", "lcoe_run_id").distinct().hint("merge")
    model_df = model_rows.withColumnRenamed("run_id", "lcoe_run_id").hint("merge")
    return salted_join(run_pairs, model_df, ["lcoe_run_id"], salt_by="forecast_run_id")


def _filter_capital_spend(capex: DataFrame) -> DataFrame:
    return capex.filter("NOT is_pre_cod_opex")


def _sum_capital_spend(capex: DataFrame) -> DataFrame:
    return aggregate_by(
        _filter_capital_spend(capex),
        FORECAST_PLANT,
        capex_usd=round_to_cents("sum(monthly_spend_usd)"),
    )
