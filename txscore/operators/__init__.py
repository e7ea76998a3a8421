"""DataFrame-to-DataFrame operators: profiles, pivots, sequences, ranks, blends and metrics."""
