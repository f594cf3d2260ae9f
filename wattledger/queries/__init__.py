"""Ready-made queries. Each is a function of a session and a folder that returns a DataFrame.

A query whose second parameter is `folder` reads either a feed archive or the root of a lakehouse.
One whose second parameter is `archive_folder` needs the arrival dates that only an archive has.
Queries that load tables keep them under `root`, or in a scratch folder if none is given.

`sql/` states the result of each query that has a single right answer, in DuckDB's dialect. The
tests compare the two.
"""
