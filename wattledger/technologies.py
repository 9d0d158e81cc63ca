"""The five technologies of a hybrid power facility and the classifications used by the cost model."""

TECHNOLOGIES = ("Solar", "Wind", "Gas", "BESS", "DTC")

# Technologies that produce energy. BESS only stores it, and DTC is the load that consumes it.
GENERATING_TECHNOLOGIES = ("Solar", "Wind", "Gas")

# Technologies whose cost is quoted per MWh. The others are quoted per kW-month of capacity.
ENERGY_PRICED_TECHNOLOGIES = ("Solar", "Wind")

# Technologies eligible for the investment tax credit.
TAX_CREDIT_TECHNOLOGIES = ("Solar", "Wind", "BESS")

# Technologies that are five-year property for tax depreciation. The others are twenty-year property.
FIVE_YEAR_PROPERTY = ("Solar", "Wind", "BESS")

# Label for results aggregated across all technologies.
FACILITY = "Facility"

# A plant is one technology within one run. Nearly every join and aggregation in the model uses this composite key.
PLANT_KEYS = ["run_id", "technology"]
