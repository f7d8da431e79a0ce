"""playrec: listening analytics, a factor-model recommender and click-event ingestion on Spark.

The library is organised by layer:

* ``playrec.sources``   -- readers and writers for the raw tables, topic logs and collections
* ``playrec.functions`` -- column expressions shared by the operators (parsing, hashing, JSON)
* ``playrec.operators`` -- DataFrame -> DataFrame building blocks
* ``playrec.streaming`` -- Structured Streaming services built from the operators
* ``playrec.plans``     -- end-to-end jobs taking ``(spark, data_dir)`` and returning a DataFrame
"""

__version__ = "0.1.0"
