"""Cost models of hybrid power projects on Spark: from workbook cells to the levelized cost of energy."""

from wattledger.operators.lcoe import component_lcoe, facility_lcoe
from wattledger.operators.method import FROM_RATES, STANDARD, Method
from wattledger.operators.portfolio import Portfolio
from wattledger.sources.warehouse import Warehouse

__all__ = [
    "FROM_RATES",
    "STANDARD",
    "Method",
    "Portfolio",
    "Warehouse",
    "component_lcoe",
    "facility_lcoe",
]
