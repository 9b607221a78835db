"""DataFrame -> DataFrame operators.  None of them collects fact data."""
