"""posrisk: loan-default analysis from point-of-sale repayment history, on Spark.

The package turns a monthly POS balance feed into per-customer repayment
features, joins them to loan applications, profiles, cleans and scores the
result, reports default rates by segment, and measures how much the
history features improve class-balanced default models (MLlib).
"""

__version__ = "0.1.0"
