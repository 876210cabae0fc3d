"""snaplake: a Spark-native lake for periodic rental-listing snapshots.

Raw per-city dumps of listings, calendars and reviews are cleaned into typed
silver tables, modelled as a gold star schema with Type 2 property history,
summarised into neighbourhood and host marts, checked for quality and schema
drift, and loaded incrementally by a snapshot ledger. Every operator is a
DataFrame function that handles any number of (city, snapshot date) scopes in
one Spark job.
"""

__version__ = "0.1.0"
