"""DataFrame-to-DataFrame operators: decoding with an error policy,
projections and filters, and reports over topic logs and commit histories."""
