"""Cutoff dates that the named queries use to replay previous runs."""

from datetime import date, datetime

# Exclusive cutoff for the inputs of the previous address run and the previous ledger build.
PREVIOUS_RUN_TIME = datetime(2021, 5, 1)

# The first rollup backfills all months from the usage loaded by its run time; the current one is a regular run.
FIRST_MONTH = "2020-01"
FIRST_ROLLUP_TIME = datetime(2021, 5, 16)
TODAY = date(2021, 6, 30)
