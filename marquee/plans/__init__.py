"""The catalogue analyses: each is a function from a Catalog to a DataFrame.

An analysis never collects, prints or creates a session; it only declares a
plan.  Module-level ``*_SQL`` constants state the same result in DuckDB SQL
over the typed tables (see ``marquee.sources.ingest.with_catalog``) and are
used to check the Spark plans.

Large ordered results end their sort key with a unique id.  Ties are then
ordered deterministically, and the range partitioner of the global sort can
split rows that share a popular value (say, every title rated 7.0) over
many tasks instead of one.
"""
