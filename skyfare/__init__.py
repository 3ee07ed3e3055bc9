"""skyfare: airfare price collection and buy-or-wait analytics on Apache Spark.

The package turns captured flight-search result pages and price offers into a
labelled price history, fits one least-squares price model per route, and scores
whole tables of buy-or-wait requests. Every job is a DataFrame plan (batch or
Structured Streaming) so Catalyst and adaptive execution choose the physical
strategy; Python runs inside tasks only where HTML must be parsed.

Subpackages:

- ``functions``: column expressions shared by every job (price parsing, fare
  rules, key and topic parsing).
- ``sources``: readers for the stored tables, message topics and text exports.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``plans``: end-to-end jobs that read tables, run operators and write sinks.
- ``streaming``: Structured Streaming jobs over the message topics.
"""

__version__ = "0.1.0"
