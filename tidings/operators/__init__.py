"""DataFrame -> DataFrame building blocks used by the jobs in ``tidings.plans``."""
