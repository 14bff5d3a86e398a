"""Plans of the nightly run: entity cleaning, warehouse loads, quality
gates, analytics reports, profiling and the whole-run jobs."""
