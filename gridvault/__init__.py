"""gridvault: a Spark-native Data Vault and dimensional warehouse for an electrical grid.

The library turns raw operational extracts of a grid operator (master data delivered by daily change
capture, telemetry feeds, incident tickets, work orders and asset snapshots) into

* a Data Vault of hubs, links and satellites (:mod:`gridvault.plans.vault`),
* a Kimball fact constellation of dimensions and facts (:mod:`gridvault.plans.galaxy`),
* analytical reports, data-quality checks and streaming loads on top of them.

Every operator is a pure function from DataFrames to DataFrames built from Spark's built-in
expressions, so Catalyst plans the whole job and nothing runs row by row in Python.
"""

from gridvault.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
