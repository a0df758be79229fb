"""DataFrame-to-DataFrame operators: the analyses and what they share."""
