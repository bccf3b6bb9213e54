"""DataFrame-to-DataFrame building blocks used by the jobs in ``streamtally.plans``."""
