"""DataFrame-to-DataFrame analytics: profiles, drift, sampling, metrics, curves and segments."""
