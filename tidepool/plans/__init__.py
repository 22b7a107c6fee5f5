"""Ready-made jobs over a folder of Parquet tables.

Every function takes ``(spark, base)`` - ``base`` being the folder that holds
``<table>.parquet`` files - plus keyword parameters with defaults, and returns a
DataFrame; nothing is collected to the driver.
"""
