"""subledger: subscription, billing and entitlement analytics on Spark DataFrames.

The package is organised in layers:

* ``schema``      declared table specs (types, defaults, keys, audit columns);
* ``sources``     reading tables with their declared schema, publishing snapshots;
* ``functions``   small Column-level helpers (dates, money, names);
* ``operators``   DataFrame -> DataFrame building blocks (reports, billing, checks, keys, ...);
* ``streaming``   Structured Streaming versions of the ledger aggregates;
* ``plans``       whole jobs of the form ``job(spark, root)`` that read a table folder,
                  run operators and, for changing jobs, publish a new snapshot.
"""

__version__ = "0.1.0"
