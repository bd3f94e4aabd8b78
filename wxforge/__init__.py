"""Spark jobs that turn landed weather and place data into clean, deduplicated tables.

Subpackages:

* ``functions`` -- Column expressions (unit conversions, cell parsing, text cleanup).
* ``sources``   -- readers for stored tables and landed files.
* ``operators`` -- DataFrame -> DataFrame transformations (decoders, gap finders, matchers).
* ``plans``     -- end-to-end jobs that read a folder of tables and compose operators.
* ``sinks``     -- idempotent appends, atomic replaces, CSV and JSON exports.
* ``streaming`` -- Structured Streaming forms of the loaders.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
