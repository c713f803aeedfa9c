"""Jobs: operators composed end to end, each runnable over a folder of landed tables.

Every public function here with the signature ``(spark, tables_dir)`` reads the
landed tables it needs from ``tables_dir`` and returns the job's result as a
DataFrame; jobs with side outputs (reports, zones, indexes, topics) write them
under a new work folder of the session's checkpoint root first.
"""
