"""sifter: Spark-native text and tabular classification jobs.

Subpackages:

* ``sources``   -- table and CSV readers with declared all-string schemas, CSV writer.
* ``functions`` -- column expressions: number parsing, tokenising, hashing, draws.
* ``operators`` -- DataFrame operators: cleaning, splits, encoding, features,
  models, metrics, feature selection and keyed upserts.
* ``plans``     -- end-to-end jobs over the comment, heart-study and census tables.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""
