"""DataFrame -> DataFrame operators of the bar workload."""
