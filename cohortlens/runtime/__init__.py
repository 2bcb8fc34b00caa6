"""Sessions, shared storage and concurrent jobs: what the operators need from the cluster."""
