"""Job entry points. Each job reads its feeds, applies operators, writes its output and returns a result DataFrame.

Every job is called as ``job(spark, inputs, **options)``. Common options:

``output``
    The output folder. Defaults to a new folder under ``spark.checkpoint.dir``, whose path is logged.
``strict``
    Fail on the first malformed line. By default, malformed lines are skipped and counted.
"""
