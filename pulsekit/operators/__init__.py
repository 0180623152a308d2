"""DataFrame -> DataFrame operators of the loan and sensor workloads."""
