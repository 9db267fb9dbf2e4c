"""Jobs over the credit tables. Each public job is a function of
``(spark, base_dir)`` returning a DataFrame; ``base_dir`` holds one
``<table>.parquet`` per table."""
