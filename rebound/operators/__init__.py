"""DataFrame -> DataFrame operators of the order-return workload."""
