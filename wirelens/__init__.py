"""wirelens: news-wire archives and feeds as Spark DataFrame jobs.

* ``wirelens.sources`` - input tables and raw text files as line tables;
* ``wirelens.functions`` - column expressions (tags, dates, tokenizers);
* ``wirelens.operators`` - DataFrame operators (framing, words, sentiment,
  similarity, per-file ordering);
* ``wirelens.plans`` - batch jobs, each ``job(spark, tables_dir) -> DataFrame``;
* ``wirelens.streaming`` - Structured Streaming jobs over the live feed;
* ``wirelens.sinks`` - versioned table writer.
"""
