"""Built-in queries: functions that take (spark, data_dir) and return a DataFrame.

``data_dir`` contains the tables of ``sources.tables.GridData``. Queries that write data use a
scratch folder that lasts for the application's lifetime. To keep the tables, call the query's
underlying job with your own output location.
"""
