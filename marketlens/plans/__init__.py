"""Jobs: each reads the platform's tables from a folder and returns one result DataFrame.

Every job has the signature ``(spark, folder) -> DataFrame`` and is lazy: it
builds the plan and leaves the action to the caller.
"""
