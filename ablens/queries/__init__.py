"""Reports and jobs for the coupon experiment, run against a directory of tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write data also
take ``output`` and write to their own subdirectory of it, defaulting to a new directory under
``spark.checkpoint.dir``. Unless documented otherwise, metrics cover the orders of all assigned
customers, include duplicate records and use UTC.
"""
