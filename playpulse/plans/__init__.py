"""Named jobs and reports: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is the folder holding the landed tables as Parquet
(``game_messages.parquet``, ``players.parquet``, ``offset_commits.parquet``,
``store_items.parquet``).  Jobs that maintain stored tables write them under a
new folder inside the session's checkpoint folder and return the table as a
reader sees it.
"""
