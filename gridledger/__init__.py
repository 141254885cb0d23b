"""gridledger: unbilled-energy analytics on Spark DataFrames.

The library turns packed interval meter data into half-hourly site profiles,
aggregates them into customer-segment load profiles, reconciles metered
against billed usage, estimates unbilled days, renders NEM12 estimate files
and produces the monthly accrual export.  Every stage is a function from
DataFrames to a DataFrame; nothing is collected to the driver.

Layout:

* ``sources``   - declared table schemas, readers and sinks (profile store,
  CSV chunks, NEM12 files, quarantine).
* ``functions`` - column expressions shared by operators (binary decoding,
  quality flags, resampling, date rules, rounding).
* ``operators`` - the table operators, grouped by business area.
* ``plans``     - the monthly run's jobs wired to a folder of tables.
* ``streaming`` - Structured Streaming intake of work messages.
"""

from gridledger.config import RunWindow, MONTHLY_RUN

__all__ = ["RunWindow", "MONTHLY_RUN"]
