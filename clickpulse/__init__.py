"""clickpulse: e-commerce clickstream and ad-click analytics on Apache Spark.

Batch jobs rank product categories, find the busiest sessions of the top
categories and measure page dwell time over a user-action log.  Streaming jobs
decode an ad-click log, keep daily click totals, rank each area's top ads,
track a sliding click trend and detect and enforce a click-fraud blacklist.

Every job is a DataFrame plan: Catalyst prunes columns, pushes filters into
the Parquet scan and picks join strategies; state lives in Spark's state store
or in tables written under the cluster's shared checkpoint folder.
"""

__version__ = "0.1.0"
