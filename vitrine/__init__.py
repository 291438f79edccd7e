"""vitrine: product-image catalogue analytics on Spark.

Ingest a URL manifest into a labelled image folder, decode and preprocess the
images, embed them with a caller-supplied encoder, keep a vector store, search
it exactly or through a cell index, and train, evaluate and apply category
classifiers -- all as DataFrame jobs.

Layout:
  functions/  column expressions (vectors, scores, paths, seeded randomness)
  sources/    tables, manifest CSV, image folders, vector store, model files
  operators/  table-to-table operators (ingest, samples, splits, search, ...)
  plans/      whole jobs that read the catalogue tables from a folder
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
