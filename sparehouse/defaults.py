"""Default business parameters for the jobs."""

from datetime import date

# Week-ending date (Saturday) of the last closed trading week.
AS_OF = date(2026, 5, 30)

# Cumulative revenue cutoffs, in percent, for the top Pareto SKUs, classes A and B, and key and mid accounts.
PARETO_CUTOFF = 80
ABC_CUTOFFS = (80, 95)
ACCOUNT_CUTOFFS = (50, 80)

# Number of top accounts used to measure customer concentration.
TOP_ACCOUNTS = 10

# Sampling fraction and seed for sales lines.
SAMPLE_RATE = 0.05
SAMPLE_SEED = 42

# Target unit fill rate, and the corresponding z-score used to size safety stock.
FILL_TARGET_PCT = 97
SERVICE_Z = 1.88

# Coefficient of variation (stddev / mean) assumed for daily demand when it is not measured.
ASSUMED_DEMAND_CV = 0.6

# Annual carrying cost as a percentage of inventory value.
CARRYING_PCT = 25

# Category label for a report's grand total row.
OVERALL_LABEL = "** OVERALL **"
