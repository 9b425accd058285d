"""wardstat: hospital visit and reimbursement analytics on Spark.

Loads staged visit and payment batches, totals inpatient and outpatient activity
per hospital, merges each batch into a cumulative per-hospital state and
publishes indicators (mean cost, reimbursed share, length of stay, recovery
rate), with data-quality checks and profiles over the weekly extract logs.
"""

__version__ = "0.1.0"
