"""shoplake: commerce analytics as Spark jobs.

The package turns an online shop's raw data (analytics events, bronze landing
tables, order and customer documents, catalog, payment, cart and stock logs)
into cleaned silver tables, gold metric tables, dashboard measures, stream
monitors and bulk re-runs of the shop's business rules.

Layout:

* ``functions``  - column-level helpers (blank tests, safe division, rounding).
* ``sources``    - table readers, the message envelope parser and sinks.
* ``operators``  - lazy ``DataFrame -> DataFrame`` transformations.
* ``streaming``  - Structured Streaming jobs with checkpoints.
* ``plans``      - runnable jobs: read a folder of tables, apply operators
                   with their documented parameters, return a DataFrame.
"""

__version__ = "0.1.0"
