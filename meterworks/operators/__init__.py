"""DataFrame-to-DataFrame building blocks of the billing jobs."""
