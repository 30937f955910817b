"""DataFrame -> DataFrame steps. None of them collects rows to the driver."""
