"""Spark-native sales book and stock analytics for a vending-machine fleet.

The package turns landed vendor order pages, spreadsheet exports and stock
snapshots into one de-duplicated, typed sales book and answers fleet-wide
questions over it: revenue, orders and units per machine, product, hour, day
and week; gap-free series; and stock that is running low against recent sales.

Layout:

* ``functions`` - column expressions (parsing, padding, status mapping, money).
* ``sources``   - readers for landed pages, exports and keyed raw snapshots.
* ``sinks``     - writers for the book, machine table, CSV copy and raw store.
* ``operators`` - DataFrame -> DataFrame transformations (normalise, de-duplicate,
  aggregate, densify, rank, document, audit).
* ``plans``     - jobs that read tables from a folder and chain operators.
* ``streaming`` - Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"
