"""DataFrame-to-DataFrame building blocks of the rating and recommendation jobs."""
