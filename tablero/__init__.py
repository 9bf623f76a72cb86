"""tablero: reporting, validation and maintenance jobs for relational business data on Spark.

The library covers four small business domains (film rentals, budgets, a university and a shop
catalogue, plus a car and a country table) and expresses every report, check and job as DataFrame
transformations so that Catalyst and the cluster do the planning and the heavy lifting.

Layout:

- ``sources``: declared table schemas, the table loader, batch ingestion and idempotent writers.
- ``functions``: column helpers for date windows, money formatting and audit text.
- ``operators``: generic relational operators (top-k, null-aware anti join, relational
  division, dense ids, guards, key and reference checks).
- ``plans``: the domain reports and jobs built from those operators.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

from tablero.sources.tables import Tables

__all__ = ["Tables"]
