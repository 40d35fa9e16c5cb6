"""Job plans: the star load, the strict refresh, reference SQL and the analyses."""
