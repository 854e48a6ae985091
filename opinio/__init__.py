"""opinio: customer-comment sentiment analytics on Spark.

Comments about restaurant brands are exported as CSV, published as JSON
messages, cleaned and tokenized, turned into TF-IDF features, scored by a
multinomial logistic model or four one-vs-rest linear SVMs, stored with
their label and confidence, and summarised per brand.  Every step is a
DataFrame transformation, so the same code runs in batch and in
Structured Streaming.

Layout:
    functions/  column expressions (cleaning, parsing, JSON, scores)
    sources/    reading and writing the export, the topic and the store
    operators/  DataFrame -> DataFrame steps (features, scoring, reports)
    plans/      MLlib pipelines: label indexing, training, evaluation
    streaming/  the scoring jobs and the live summary
    jobs/       runnable jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
