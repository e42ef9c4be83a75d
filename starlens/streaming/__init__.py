"""Incremental versions of ingest and key aggregates with Structured Streaming.

* ``ingest``           feed files -> validated order lines and quarantine
* ``aggregates``       monthly sales, headline totals, revenue by category
* ``customer_report``  per-customer streaming state and the stored, upserted report
* ``changelog``        exactly-once epoch partitions and latest-per-key reads
"""
