"""DataFrame-to-DataFrame operators of the finance engine."""
