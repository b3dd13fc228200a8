"""starloom: a Spark-native loader from denormalised sales exports to a star-schema warehouse.

Modules:

* ``functions``: column expressions (blanks, strict casts, dates, content hashes);
* ``operators``: reusable DataFrame operators (first row wins, dense keys at
  scale, key lookups, check counters, staged intermediates);
* ``sources``: readers for export drops, CSV files and stored warehouses;
* ``plans``: the pet-store model composed from them (staging, dimensions,
  facts, marts, quality report, validation, build and publish);
* ``streaming``: continuous ingest of arriving export files.
"""
