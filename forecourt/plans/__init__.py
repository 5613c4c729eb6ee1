"""Station queries, one module per business area.

Each query has a DataFrame-level function (tables in, DataFrame out, explicit
days) and a job entry point of the same name as the dataset it produces,
taking ``(spark, data_dir)`` plus optional parameters.
"""
