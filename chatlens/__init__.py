"""chatlens: set-based Spark jobs over chat-backend data.

Stored tables (users, groups, memberships, messages) and server logs
(connection events, raw socket frames, HTTP request bodies) are read as
typed DataFrames.  Operators are plain functions from DataFrames to
DataFrames: they answer for every user or request at once instead of for
one request at a time, so the work is planned by Catalyst and partitioned
by Spark.
"""

__version__ = "0.1.0"
