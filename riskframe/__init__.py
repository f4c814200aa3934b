"""riskframe: credit-risk analytics as Spark DataFrame jobs.

The package turns raw loan tables (applications, bureau credits, earlier
applications, delivered model scores) into profiles, per-applicant history
features, an association-ranked model table, trained default models,
decision thresholds and risk-tier reports.

Layout:

* ``sources``   reading tables with declared schemas, stored-table writes, CSV export
* ``functions`` column expressions and small numeric helpers
* ``operators`` reusable ``DataFrame -> DataFrame`` steps
* ``plans``     named jobs that chain operators over a folder of tables
* ``streaming`` incremental versions of the history rollups and score tables
"""

__version__ = "0.1.0"
