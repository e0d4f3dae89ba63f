"""panelfx: difference-in-differences on staggered-adoption panels, written as Spark jobs.

The package turns raw panel tables into staged estimation panels, summarises them,
fits weighted fixed-effects regressions with clustered errors, diagnoses two-way
fixed effects, and runs event-study estimators.  Every pass over rows is a Spark
job; only coefficient systems whose size depends on the number of terms and
periods (never on rows or units) are solved on the driver.
"""

__version__ = "0.1.0"
