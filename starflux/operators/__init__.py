"""DataFrame operators: curves, transits, detector, catalog, photometry, summaries, reports."""
