"""Jobs: read the tables under a folder, compose operators, return or write results.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet table per
name (``chat_users.parquet``, ``messages.parquet``, ...).
"""
