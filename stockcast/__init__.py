"""stockcast: demand forecasting and inventory analytics on Spark.

Every job is a ``DataFrame -> DataFrame`` function that works on all
(store, item) series at once.  The package is split by role:

* ``sources``    reading uploads, binding column roles, the dataset store
* ``functions``  column expressions shared by many jobs (parsing, rounding,
                 inventory formulas, series windows)
* ``operators``  profiling, cleaning, features, forecasting, inventory,
                 segmentation, anomalies, scenarios, rankings, run reports,
                 stock ledger
* ``streaming``  the incremental stock ledger over a stream of sale events
* ``plans``      end-to-end jobs that read the tables of a data folder
"""

__version__ = "0.1.0"
