"""Tables that are updated incrementally, one batch at a time.

Each ``merge_*`` function turns a batch of raw lines into changes to a `tallyline.storage.tables.Store`::

    apply_new_lines(Store(spark, folder), lines, merge_posts)

The final tables are independent of batch boundaries and batch order.
"""
