"""DataFrame-to-DataFrame building blocks shared by the reports, views and feed jobs."""
