"""Ready-made questions and jobs, each a function of a session and a folder of Parquet sources.

A query builds whatever it needs from the sources. Tables and reports that it writes on the way go to a
lake in the session's checkpoint folder, and reports are also logged to the ``reelgap`` logger.
For a lasting lake or other thresholds, use ``reelgap.plans`` or the command line.

Beside each topic's code, ``<query>.sql`` states the same result in DuckDB's SQL; the tests compare the two.
"""
