"""Lloyd's k-means on Spark for building-energy design records.

The package turns landed delimited text into a keyed point table, fits
k-means with first-k seeding and a nested square-root stop rule, stores
centroid sets, and offers scoring, quality and audit jobs on top of them.

Sub-packages:

* ``functions`` -- column expressions (number form, distances, validity).
* ``sources``   -- readers and writers for line, point and centroid tables.
* ``operators`` -- DataFrame operators: numbering, parsing, assignment,
  update, shift, seeding and the iterative fit.
* ``plans``     -- the batch jobs built from the operators.
* ``streaming`` -- Structured Streaming jobs over landed lines.
"""

__all__ = ["schema", "session"]
