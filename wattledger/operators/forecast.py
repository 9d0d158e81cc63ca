"""Spend forecasts: monthly budget lines aggregated by account code.

An account code looks like ``13.55 - Site Supervision``. Its prefix, the number before the dot, determines how the
line is classified. Lines entered or loaded twice are not deduplicated, so every roll-up preserves the raw total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wattledger.functions.months import calendar_months_between
from wattledger.functions.sql import (
    with_columns,
    case_when,
    is_in,
    literal,
    running_total,
    aggregate_by,
)
from wattledger.operators.periods import build_spend_blocks, explode_spend_blocks
from wattledger.operators.runs import (
    align_with_previous_run,
    get_distinct_runs,
    get_latest_runs,
    link_consecutive_runs,
)
from wattledger.technologies import PLANT_KEYS

UNCLASSIFIED = "UNCLASSIFIED"
PRE_COD_OPEX = "Pre-COD Opex"

# Chart of accounts: maps each prefix to a payment bucket, and each milestone and cost category to its prefixes.
BUCKETS = {
    1: "Land & Title",
    2: "Legal",
    3: "Permitting & Environmental",
    4: "Interconnection",
    5: "Deposits & Marketing",
    6: "Finance & Credit",
    7: "EPC - Other",
    9: "DSA & G&A",
    10: "Engineering",
    11: "Equipment",
    13: "Construction",
    14: "Operations",
    15: "Solar EPC",
    16: "BESS EPC",
    18: "Wind EPC",
    22: "Gas EPC",
}
MILESTONES = {
    "Soft Costs & Development": (1, 2, 3, 4, 5, 6, 9),
    "Engineering & Design": (10,),
    "Equipment Procurement": (11, 15, 16, 18, 22),
    "Construction Progress": (7, 13),
    "Pre-COD Operational Opex": (14,),
}
CATEGORIES = {
    "Development": (1, 2, 3, 4, 9),
    "Engineering": (10,),
    "Equipment & Procurement": (11, 15, 16, 18, 22),
    "Construction": (7, 13),
    "Soft Costs - Finance": (5, 6),
    PRE_COD_OPEX: (14,),
}

# Financing costs and these accounts may be either capitalized or expensed, so they need an accountant's review.
AMBIGUOUS_PREFIXES = (6,)
AMBIGUOUS_ACCOUNTS = ("9.99", "13.20", "14.00", "22.80")

_RUN_ATTRIBUTES = ("run_label", "run_type", "project_id")
_LINE_COLUMNS = (
    "run_id",
    *_RUN_ATTRIBUTES,
    "technology",
    "cat",
    "acct_code",
    "budget_item",
    "vendor",
    "cost_type",
    "source_row",
)
_SPEND_AGG = {"monthly_spend_usd": "sum(monthly_spend_usd)"}
_LINE_COUNT_AGG = {"source_line_count": "count(*)"}


def _classify_by_prefix(
    prefixes_by_label: Mapping[str, Sequence[int]], default: str
) -> str:
    branches = [
        (is_in("acct_prefix", prefixes), literal(label))
        for label, prefixes in prefixes_by_label.items()
    ]
    return case_when(branches, literal(default))


_PREFIX = {
    "acct_prefix": r"try_cast(regexp_substr(acct_code, r'^[0-9]+(?=\.)') AS bigint)"
}
_CATEGORY = {"major_category": _classify_by_prefix(CATEGORIES, UNCLASSIFIED)}


@dataclass(frozen=True)
class RollUp:
    """An aggregation of monthly spend by ``keys``, applied to ``unpivot_forecast`` output or rendered as a SQL view.

    ``classes`` are columns derived for each line before grouping, and ``results`` are expressions computed per group.
    """

    keys: Sequence[str]
    results: Mapping[str, str]
    classes: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, spend: DataFrame) -> DataFrame:
        return aggregate_by(
            spend.selectExpr("*", *_alias_expressions(self.classes)),
            self.keys,
            **self.results,
        )

    def sql(self, spend: str) -> str:
        """Return the SQL that applies this roll-up to the ``spend`` query."""
        subquery = f"SELECT {', '.join(['*', *_alias_expressions(self.classes)])} FROM ({spend})"
        return f"SELECT {', '.join([*self.keys, *_alias_expressions(self.results)])} FROM ({subquery}) GROUP BY {', '.join(self.keys)}"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in expressions.items()]


def _with_prefix(df: DataFrame) -> DataFrame:
    return with_columns(df, **_PREFIX)


def with_category(df: DataFrame) -> DataFrame:
    """Add the cost category of each line's account code as ``major_category``."""
    return with_columns(_with_prefix(df), **_CATEGORY)


def unpivot_forecast(
    raw_forecast: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the forecast to one row per budget line and month with spend, the ``spend`` input of the roll-ups.

    If line-level ``partition_columns`` are given, the result is range-partitioned by them. The shuffle runs on
    blocks of months, before the explode copies the line's attributes to every month.
    """
    blocks = build_spend_blocks(raw_forecast, _LINE_COLUMNS)
    exploded = explode_spend_blocks(
        blocks.repartitionByRange(*partition_columns) if partition_columns else blocks,
        _LINE_COLUMNS,
    )
    return exploded.withColumnsRenamed(
        {"period_date": "forecast_date", "amount": "monthly_spend_usd"}
    )


# Group by exact account code. Case and whitespace are not normalized.
by_cost_code = RollUp(
    [*PLANT_KEYS, "acct_code", "forecast_date", *_RUN_ATTRIBUTES],
    _SPEND_AGG | _LINE_COUNT_AGG,
)

# Group by account prefix, labelled with its payment bucket. Each unknown prefix keeps its own row.
by_bucket = RollUp(
    [*PLANT_KEYS, "forecast_date", "acct_prefix", *_RUN_ATTRIBUTES],
    {
        "pmt_bucket": _classify_by_prefix(
            {name: [prefix] for prefix, name in BUCKETS.items()}, UNCLASSIFIED
        )
    }
    | _SPEND_AGG,
    classes=_PREFIX,
)

# Group by payment milestone.
by_milestone = RollUp(
    [*PLANT_KEYS, "forecast_date", "major_category", *_RUN_ATTRIBUTES],
    _SPEND_AGG | _LINE_COUNT_AGG,
    classes=_PREFIX
    | {"major_category": _classify_by_prefix(MILESTONES, "UNCLASSIFIED_MILESTONE")},
)

# Group by cost category, flagging opex incurred before the commercial operation date (COD).
capex_inputs = RollUp(
    [*PLANT_KEYS, "forecast_date", "major_category", *_RUN_ATTRIBUTES],
    {"is_pre_cod_opex": f"major_category = {literal(PRE_COD_OPEX)}"} | _SPEND_AGG,
    classes=_PREFIX | _CATEGORY,
)


def find_largest_payments(spend: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the total spend and the largest payment (``top_*``) for each group of ``unpivot_forecast`` rows.

    Refunds rank as negative amounts. Ties are broken by earliest date, then by lowest source row number.
    """
    detail_columns = ("forecast_date", "source_row", "vendor", "budget_item")
    top_payment_expr = (
        f"min(struct(-monthly_spend_usd AS saving, {', '.join(detail_columns)}))"
    )
    return aggregate_by(
        spend,
        keys,
        spend_usd="sum(monthly_spend_usd)",
        **_LINE_COUNT_AGG,
        top=top_payment_expr,
    ).selectExpr(
        "* EXCEPT (top)",
        "-top.saving AS top_spend_usd",
        *[f"top.{name} AS top_{name}" for name in detail_columns],
    )


def classify_costs(spend: DataFrame) -> DataFrame:
    """Sum spend per account code and classify it as capex, opex or ambiguous so unclear costs can be reviewed."""
    totals = aggregate_by(
        spend,
        [*PLANT_KEYS, "acct_code"],
        total_spend_usd="sum(monthly_spend_usd)",
        **_LINE_COUNT_AGG,
    )
    return _with_cost_class(totals).select(
        *PLANT_KEYS,
        "acct_code",
        "cost_classification",
        "total_spend_usd",
        *_LINE_COUNT_AGG,
    )


def as_capex_fact(spend: DataFrame) -> DataFrame:
    """Aggregate unambiguous capex lines to the schema of the model's monthly capex table."""
    capex_lines = _with_cost_class(spend).filter("cost_classification = 'capex'")
    return _aggregate_by_month_end(
        capex_lines,
        monthly_capex_usd="sum(monthly_spend_usd)",
        component_count="count(*)",
    )


def as_om_fact(spend: DataFrame) -> DataFrame:
    """Aggregate monthly O&M spend from lines in the operations category or on an operations account."""
    om_lines = spend.filter("cat = 'OPR' OR startswith(acct_code, '14.')")
    return _aggregate_by_month_end(
        om_lines, om_monthly_usd_from_forecast="sum(monthly_spend_usd)"
    )


def compute_forecast_drift(raw_forecast: DataFrame) -> DataFrame:
    """Compare each category's total cost and last month of spend with the project's previous forecast."""
    keys = [*PLANT_KEYS, "major_category"]
    totals = aggregate_by(
        with_category(unpivot_forecast(raw_forecast)),
        keys,
        spend_usd="sum(monthly_spend_usd)",
        last_month="max(forecast_date)",
    )
    comparison = aggregate_by(
        align_with_previous_run(totals, link_consecutive_runs(raw_forecast)),
        [*keys, "project_id", "previous_run_id"],
        spend_usd="sum(IF(is_previous, 0, spend_usd))",
        previous_spend_usd="sum(IF(is_previous, spend_usd, 0))",
        last_month="max(IF(is_previous, NULL, last_month))",
        previous_last_month="max(IF(is_previous, last_month, NULL))",
    )
    return with_columns(
        comparison,
        slip_months=calendar_months_between("previous_last_month", "last_month"),
    )


def portfolio_liquidity(raw_forecast: DataFrame) -> DataFrame:
    """Compute cash requirements per technology and quarter from each project's latest current forecast."""
    current_forecasts = raw_forecast.filter("run_type = 'current_forecast'")
    latest_runs = get_latest_runs(
        get_distinct_runs(current_forecasts, "project_id", "pushed_at")
    )
    spend = with_columns(
        unpivot_forecast(current_forecasts),
        quarter_end="last_day(add_months(trunc(forecast_date, 'quarter'), 2))",
    )
    # Each project has one latest run, so the row count per technology and quarter equals the project count.
    run_totals = aggregate_by(spend, [*PLANT_KEYS, "quarter_end"], **_SPEND_AGG).join(
        latest_runs, "run_id", "left_semi"
    )
    quarterly_totals = aggregate_by(
        run_totals,
        ["technology", "quarter_end"],
        spend_usd="sum(monthly_spend_usd)",
        project_count="count(*)",
    )
    cumulative_spend = running_total("spend_usd", ["technology"], "quarter_end")
    return quarterly_totals.selectExpr(
        "technology",
        "quarter_end",
        "spend_usd",
        f"{cumulative_spend} AS cumulative_spend_usd",
        "project_count",
    )


def estimate_vendor_counts(spend: DataFrame) -> DataFrame:
    """Estimate the number of distinct vendors and projects with spend in each category and year.

    The counts are HyperLogLog estimates with a standard error below 1%. Sketches have a fixed size, so data skew
    toward one category does not make it more expensive to count.
    """
    return aggregate_by(
        with_columns(with_category(spend), calendar_year="bigint(year(forecast_date))"),
        ["major_category", "calendar_year"],
        **_LINE_COUNT_AGG,
        vendor_count="hll_sketch_estimate(hll_sketch_agg(nullif(lower(trim(vendor)), ''), 14))",
        project_count="hll_sketch_estimate(hll_sketch_agg(project_id, 14))",
    )


def _with_cost_class(df: DataFrame) -> DataFrame:
    account_number = r"regexp_substr(acct_code, r'^[0-9]+\.[0-9]*')"
    cost_class = case_when(
        [
            (
                f"{is_in('acct_prefix', AMBIGUOUS_PREFIXES)} OR {is_in(account_number, AMBIGUOUS_ACCOUNTS)}",
                "'ambiguous'",
            ),
            (is_in("acct_prefix", CATEGORIES[PRE_COD_OPEX]), "'opex'"),
        ],
        otherwise="'capex'",
    )
    return with_columns(_with_prefix(df), cost_classification=cost_class)


def _aggregate_by_month_end(df: DataFrame, **aggregates: str) -> DataFrame:
    renamed = df.withColumnRenamed("forecast_date", "calendar_month_end")
    return aggregate_by(renamed, [*PLANT_KEYS, "calendar_month_end"], **aggregates)
