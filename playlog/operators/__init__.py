"""DataFrame-to-DataFrame operators; the jobs in ``playlog.plans`` compose them."""
