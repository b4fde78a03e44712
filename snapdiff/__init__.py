"""snapdiff: compare snapshots of fixed-width records with Spark.

The library reads fixed-width records by declared layouts of named byte ranges,
builds composite keys and fingerprints, reports added, removed and modified
records with per-field differences, pairs snapshot files of two directories by
name resemblance, and keeps run ledgers and their summaries.  Every step is a
DataFrame transformation that Catalyst plans and Spark executes.
"""

__version__ = "0.1.0"
