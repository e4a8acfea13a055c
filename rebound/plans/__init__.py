"""Named jobs: each takes (spark, tables_root) and returns its result DataFrame.

``tables_root`` is the folder holding the input Parquet tables
(``shop_orders.parquet``, ``risk_model.parquet``, ...).
"""
