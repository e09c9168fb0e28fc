"""pitwall: an incremental motor-racing lakehouse on Apache Spark.

Deliveries of eight datasets are loaded into typed processed tables
(:mod:`pitwall.plans.ingest`), kept current by keyed upserts
(:mod:`pitwall.operators.writes`) in weekly runs (:mod:`pitwall.plans.pipeline`)
or streams (:mod:`pitwall.streaming`), and turned into marts, reports,
analytics and checks (:mod:`pitwall.plans`).  Every job is also available as
a function of ``(spark, raw_dir)`` in :mod:`pitwall.plans.jobs`.
"""
