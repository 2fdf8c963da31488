"""Query plans: each function takes ``(spark, tables_dir)``, reads the lake's input tables there and returns the
result as a DataFrame. They compose the operators of :mod:`strata.operators` for the churn table spec."""
