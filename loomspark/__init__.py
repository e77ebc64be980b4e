"""loomspark: web-log, ad-exchange and event-stream analytics as Spark jobs.

Every job is a plain function from DataFrames to a DataFrame (or a sink), built
from Spark's DataFrame API so Catalyst can push filters into scans, prune
columns, and pick join and aggregation strategies.  Sub-packages:

* ``sources``   - table loading, files, catalog tables, JDBC and stream sources.
* ``functions`` - column expressions: request-line splitting, cookies, masking,
                  IP numbers, geohashes and rule matching.
* ``operators`` - reusable relational operators: range joins, keyed-table
                  updates, wide-column cells, ranking and set operations.
* ``plans``     - the jobs themselves: request preprocessing, crawler
                  detection, ad reports, traffic reports and general batch jobs.
* ``streaming`` - Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
