"""marquee: a Spark-native analytics and recommendation engine for streaming media catalogs.

The package loads landed catalog, chart and trailer feeds into typed stage tables, answers
dashboard questions over the weekly charts, builds content-based recommendations from TF-IDF
vectors with exact nearest-neighbour search, scores and registers training runs,
and prepares overview text for similarity search (chunking, embedding, versioned vector store).

Layout:
    sources/    readers and writers of landed feeds and stage tables
    functions/  column expressions and small per-row helpers
    operators/  DataFrame-to-DataFrame building blocks
    plans/      whole jobs and reports over a folder of input tables
    streaming/  Structured Streaming versions of the incremental loads
"""

__all__ = ["session", "schemas"]
