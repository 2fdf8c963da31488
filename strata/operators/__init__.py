"""DataFrame operators: pure ``DataFrame -> DataFrame`` steps of the lake, driven by a table spec."""
