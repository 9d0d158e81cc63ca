"""Estimate LCOE from the inputs tab alone, to screen scenarios before their capex and opex tabs exist."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.sql import with_columns, aggregate_by
from wattledger.learning.splits import PROJECT_SPLIT
from wattledger.operators import inputs, lcoe, opex, silver, tax
from wattledger.operators.partitioning import salted_join
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.timeline import schedule_plants
from wattledger.sources.scratch import ScratchFolder
from wattledger.technologies import PLANT_KEYS, TECHNOLOGIES

# Annual opex as a fraction of capex. This is only a baseline that the model corrects.
_TYPICAL_OPEX_SHARE = 0.02

# Operating costs that can be computed from the inputs tab alone.
_KNOWN_COSTS = {
    "lease_usd": opex.rates.lease_by_acreage(),
    "items_usd": opex.items.items_not_in_totals(),
    "insurance_usd": opex.rates.insurance(),
    "property_tax_usd": opex.rates.property_tax(),
    "hv_usd": opex.rates.hv_maintenance(),
}

# Maintenance is not in the inputs tab, but tends to scale with capacity and capex.
_SIZE_PROXIES = {
    "capacity": "capacity_mw * 1000 * operating_months",
    "capex": "capex / 1000 * operating_months",
}
_MARKUPS = {**{name: name for name in _KNOWN_COSTS}, **_SIZE_PROXIES}

_UNITS = f"IF({lcoe.IS_PRICED_BY_ENERGY}, mwh, capacity_mw * 1000 * nvl(life_years * 12, operating_months))"

# A baseline LCOE and each markup relative to it, on a log scale. The model learns a coefficient for each.
FEATURE_EXPRESSIONS = {
    "log_rough_lcoe": f"ln(try_divide(rough_cost, {_UNITS}))",
    **{
        f"log_{name}_markup": f"log1p(try_divide({usd}, rough_cost))"
        for name, usd in _MARKUPS.items()
    },
}

# Malformed workbooks produce cost outliers. Each refit down-weights plants whose log residual exceeds its threshold.
_TRIM_THRESHOLDS = (1.0, 0.3)


def build_plant_features(portfolio: Portfolio) -> DataFrame:
    """Evaluate ``FEATURE_EXPRESSIONS`` for every plant with a timeline. Features that cannot be computed are null."""
    plants_df = portfolio.plants(
        *opex.parts_of(_KNOWN_COSTS), *silver.TAX_TERMS, inputs.UNIT_COSTS
    )
    dollars_per_watt = "aggregate(sort_array(capex_unit_cost), 0D, (total, part) -> total + part.dollar_per_w)"
    capex_df = with_columns(
        schedule_plants(plants_df),
        rough_capex=f"{dollars_per_watt} * installed_capacity_mw * 1E6D",
    )
    lifetime_totals_df = aggregate_by(
        opex.priced_spans(
            silver.with_tax_basis(capex_df, capex="rough_capex"), _KNOWN_COSTS
        ),
        [*PLANT_KEYS, *portfolio.lineage],
        capex="max(rough_capex)",
        tax_benefits=f"max({tax.CLAIMED_CREDIT} + {tax.CLASS_BASIS} * {tax.TAX_RATE})",
        capacity_mw="max(installed_capacity_mw)",
        life_years="max(useful_life_years)",
        operating_months="nvl(sum(months), 0)",
        mwh="sum(monthly_generation_mwh * months)",
        **{name: f"sum({name} * months)" for name in _KNOWN_COSTS},
    )
    baseline_opex = f"capex * {_TYPICAL_OPEX_SHARE}D * operating_months / 12"
    baseline_df = with_columns(
        lifetime_totals_df, rough_cost=f"capex - tax_benefits + {baseline_opex}"
    )
    return portfolio.result(
        with_columns(baseline_df, **FEATURE_EXPRESSIONS),
        *PLANT_KEYS,
        *FEATURE_EXPRESSIONS,
    )


def fit(examples_df: DataFrame, scratch: ScratchFolder) -> LinearRegressionModel:
    """Fit one log-linear model per technology on plant features with a ``project_id`` and a positive ``actual_lcoe``.

    Runs of the same project are near-duplicates, so each project gets equal weight regardless of its run count.
    """
    weights_df = aggregate_by(examples_df, ["project_id"], share="1 / count(*)")
    weighted_df = scratch.keep(
        salted_join(examples_df, weights_df, ["project_id"], salt_by="run_id")
    )
    train_df = with_columns(
        _with_features(weighted_df), log_lcoe="ln(actual_lcoe)", weight="share"
    ).filter("log_lcoe < 700")

    # Regularize only to avoid a singular matrix. Features have low variance per technology, so more would underfit.
    regression = LinearRegression(
        labelCol="log_lcoe", weightCol="weight", solver="normal", regParam=1e-7
    )
    model = regression.fit(train_df)
    for threshold in _TRIM_THRESHOLDS:
        robust_weight = f"IF(abs(prediction - log_lcoe) < {threshold}D, 1D, 1E-4D)"
        model = regression.fit(
            with_columns(
                model.transform(train_df), weight=f"share * {robust_weight}"
            ).drop("prediction")
        )
    return model


def predict(model: LinearRegressionModel, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_lcoe``, which is always finite, to the output of ``build_plant_features``."""
    scored_df = model.transform(_with_features(features_df))
    return scored_df.selectExpr(
        *features_df.columns,
        "exp(greatest(-50, least(50, prediction))) AS predicted_lcoe",
    )


def screen(portfolio: Portfolio, model_path: str) -> DataFrame:
    """Estimate the LCOE of new runs with a saved model. Only their inputs tab is read."""
    return predict(
        LinearRegressionModel.load(model_path), build_plant_features(portfolio)
    ).select(*PLANT_KEYS, "predicted_lcoe")


def train(portfolio: Portfolio, model_path: str, scratch: ScratchFolder) -> DataFrame:
    """Fit on the training projects, save the model, and return actual and predicted LCOE where actual is positive."""
    actual_df = lcoe.component_lcoe(portfolio).selectExpr(
        *PLANT_KEYS, "lcoe_usd_per_unit AS actual_lcoe"
    )
    features_df = build_plant_features(
        Portfolio(portfolio.raw, portfolio.only, lineage=["project_id"])
    )
    examples_df = scratch.keep(
        with_columns(actual_df.join(features_df, PLANT_KEYS), data_split=PROJECT_SPLIT)
    ).filter("actual_lcoe > 0")

    train_df = examples_df.filter("data_split = 'train'")
    if train_df.isEmpty():
        scored_df = with_columns(examples_df, predicted_lcoe="double(NULL)")
    else:
        model = fit(train_df, scratch)
        model.save(model_path)
        scored_df = predict(model, examples_df)
    return scored_df.select(*PLANT_KEYS, "data_split", "actual_lcoe", "predicted_lcoe")


def _with_features(df: DataFrame) -> DataFrame:
    """Add a vector with one block (intercept, missing-baseline flag, features) per technology, zero for all others."""
    block = [
        "1D",
        "IF(abs(log_rough_lcoe) < 100, 0D, 1D)",
        *(f"IF(abs({name}) < 100, {name}, 0D)" for name in FEATURE_EXPRESSIONS),
    ]
    blocks = ", ".join(
        f"IF(technology = '{name}', block, array_repeat(0D, {len(block)}))"
        for name in TECHNOLOGIES
    )
    block_df = with_columns(df, block=f"array({', '.join(block)})")
    return block_df.withColumn("features", array_to_vector(F.expr(f"concat({blocks})")))
