"""Ready-made jobs over the student registry.

Every job is a function ``(spark, base)`` where ``base`` is the folder holding
the registry's Parquet tables; it returns a lazy DataFrame (jobs that publish
or maintain stored tables write them first and return what they wrote).
"""
