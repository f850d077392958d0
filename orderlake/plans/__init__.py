"""Runnable jobs.  Each takes a session and the folder holding the raw
tables, and returns the job's result as a DataFrame.  Jobs that write a
table write it under a fresh folder inside the shared folder named by
``spark.checkpoint.dir`` (or an explicit path) and return the stored rows."""
